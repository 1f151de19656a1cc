"""Evaluation of predictions against held-out ratings.

Throughout this package, `scores` has the columns `model_name`, `userid`, `movieid` and
`prediction`, with one row per model and (user, movie) pair (see `scores.deduplicate_scores`).
`truth` is the ground truth, with the columns `userid`, `movieid` and `rating`; multiple rows for
the same pair are duplicates. All models are evaluated in a single pass.
"""
