"""Structured Streaming over watched folders of delivered files.

- ``source``: the delivery file source, availableNow runs, per-batch outputs.
- ``layouts``: line layouts of the feeds and their validity rules.
- ``jobs``: per-delivery jobs (file source, backfill, preview, vectors,
  labelled examples, quarantine, batch health, frozen-model scoring).
- ``online``: online k-means and least squares with versioned state.
- ``scoring_job``: a classifier trained on CSV exports scoring a test stream.
"""
