"""Jobs taking a session and folders, returning result DataFrames.

- ``transaction_reports``: profiles, splits, caps and features over ``card_txn``.
- ``prediction_reports``: stored predictions evaluated against labels.
- ``saved_model_scoring``: saved models applied to every transaction; k-means reports.
- ``model_training``: classifiers and k-means trained on ``card_txn``.
- ``csv_reports``: typed scan, audit and quarantine of raw CSV exports.
- ``holdout``: train-and-hold-out experiments on CSV exports, with save and reload.
- ``clustering``: k-means on CSV exports with costs and scatter grid.
- ``incremental``: exactly-once loads of new export files; keyed upsert of predictions.
- ``stream_tables``: the stream line rules applied to stored stream lines.

Reference SQL for DuckDB sits beside the query it states, as ``*_SQL`` constants.
"""
