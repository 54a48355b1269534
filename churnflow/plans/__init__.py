"""Jobs over a data folder: each reads the stored tables it needs and returns a DataFrame.

A data folder holds one Parquet dataset per table (``listen_log.parquet``,
``topic_records.parquet``, ``churn_predictions.parquet``, ``page_kinds.parquet``).
Jobs that write (saved tables, models, stream targets) use fresh folders under
the session's shared checkpoint folder.
"""
