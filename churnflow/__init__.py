"""churnflow: activity-log and churn analytics on Spark.

Land a music service's JSON activity log from a message topic or files into a
day-partitioned Parquet table, clean and profile it, compare users who stay
with users who leave, build per-user behaviour features, and train, tune,
evaluate and apply churn classifiers with Spark ML. Every operator is a plain
``DataFrame -> DataFrame`` function that composes with ``DataFrame.transform``.
"""

__version__ = "0.1.0"
