"""Ingestion of raw CSV lines into typed, validated tables.

The input is always a table of lines: `file_name`, `delivery_no`, `file_kind`, `line_no` (1-based)
and `line_text`. A delivery is a full snapshot made up of five file kinds; higher numbers are newer.
"""
