"""Command line for the batch and streaming jobs.

    python -m churnflow features --events events --table user_features
    python -m churnflow train --events events --table user_features --model hdfs:///models/churn
    python -m churnflow score --events events --model hdfs:///models/churn --table churn_scores
    python -m churnflow refresh --events events --history hdfs:///feature-history --table user_features
    python -m churnflow compact --table events
    python -m churnflow land --servers broker:9092 --topic listen-events \\
        --target hdfs:///events --checkpoint hdfs:///checkpoints/events

On a cluster, ship the package with ``--py-files`` and pass this file to
``spark-submit`` with the same arguments.

``--events`` is a catalog table name or a folder of the day-partitioned event table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from churnflow.config import configure


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="churnflow", description=__doc__.split("\n")[0])
    jobs = parser.add_subparsers(dest="job", required=True)

    features = jobs.add_parser("features", help="build and save the per-user feature table")
    features.add_argument("--events", required=True)
    features.add_argument("--table", required=True)
    features.add_argument("--location")

    train = jobs.add_parser("train", help="compare models, tune the forest and save it with its encoders")
    train.add_argument("--events", required=True)
    train.add_argument("--table", required=True, help="feature table to write")
    train.add_argument("--location")
    train.add_argument("--model", required=True)
    train.add_argument("--seed", type=int, default=42)

    score = jobs.add_parser("score", help="score every user with a saved model")
    score.add_argument("--events", required=True)
    score.add_argument("--model", required=True)
    score.add_argument("--table", required=True, help="scores table to replace")
    score.add_argument("--location")

    refresh = jobs.add_parser("refresh", help="bring the feature table up to date with newly landed events")
    refresh.add_argument("--events", required=True)
    refresh.add_argument("--history", required=True, help="folder of what earlier refreshes counted")
    refresh.add_argument("--table", required=True)
    refresh.add_argument("--location")

    compact = jobs.add_parser("compact", help="merge the small files of each day of the event table")
    compact.add_argument("--table", required=True)

    land = jobs.add_parser("land", help="land the event topic in the day-partitioned event table")
    land.add_argument("--servers", required=True)
    land.add_argument("--topic", required=True)
    land.add_argument("--target", required=True)
    land.add_argument("--checkpoint", required=True)
    land.add_argument("--table", help="catalog name to create over the target")
    land.add_argument("--starting-offsets", default="earliest", help="where a new stream begins: earliest, latest or JSON offsets")
    land.add_argument("--max-offsets", type=int, default=200)
    land.add_argument("--trigger", default="20 seconds", help="processing-time trigger interval")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"churnflow-{args.job}")).getOrCreate()
    if args.job == "features":
        from churnflow.plans.features import build_feature_table

        build_feature_table(spark, args.events, args.table, args.location)
    elif args.job == "train":
        from churnflow.plans.modeling import train_churn_job

        train_churn_job(spark, args.events, args.table, args.location, args.model, seed=args.seed).show()
    elif args.job == "score":
        from churnflow.plans.modeling import score_users_job

        score_users_job(spark, args.events, args.model, args.table, args.location)
    elif args.job == "refresh":
        from churnflow.plans.refresh import refresh_feature_table

        refresh_feature_table(spark, args.events, args.history, args.table, args.location)
    elif args.job == "compact":
        from churnflow.sources.compaction import compact_event_table

        compact_event_table(spark, args.table)
    else:
        from churnflow.sources.topic import read_event_topic
        from churnflow.streaming.ingest import ingest_stream

        raw = read_event_topic(spark, args.servers, args.topic, args.starting_offsets, args.max_offsets)
        query = ingest_stream(
            raw, args.target, args.checkpoint, {"processingTime": args.trigger}, table=args.table
        )
        query.awaitTermination()


if __name__ == "__main__":
    main()
