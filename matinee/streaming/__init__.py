"""Structured Streaming jobs for rating events and incoming CSV lines.

Each job takes a streaming DataFrame and a directory for its tables and checkpoint. When restarted
with the same directory, it resumes without data loss or duplicates. Events are processed no matter
how late they arrive, so no job uses a watermark.
"""
