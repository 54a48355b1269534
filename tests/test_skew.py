"""A user holding a third of all events: results stay whole and exact."""

import pytest
from oracle import compare
from pyspark.sql import functions as F

from churnflow.plans.features import build_user_features
from churnflow.plans.exploration import (
    attach_user_features, churned_so_far, enrich_events, label_churn, users_by_level_churn,
)
from churnflow.plans.sql import statement
from churnflow.sources.workspace import new_folder


def _skewed_folder(spark, medium):
    """The medium log plus made-up events of one heavy account, a third of the rows."""
    base = spark.read.parquet(f"{medium}/listen_log.parquet")
    n = base.count()
    heavy = (
        spark.range(n // 2)
        .select(
            (F.lit(1759300000000) + F.col("id") * 997).alias("ts"),
            F.lit("heavy").alias("userid"),
            (F.col("id") % 40).cast("int").alias("sessionid"),
            F.when(F.col("id") % 7 == 0, "Thumbs Up").otherwise("NextSong").alias("page"),
            (F.col("id") % 300).cast("int").alias("iteminsession"),
            F.when(F.col("id") % 2 == 0, "paid").otherwise("free").alias("level"),
            F.when(F.col("id") % 7 == 0, None).otherwise(F.lit(200.5)).cast("double").alias("length"),
            F.lit(1750000000000).alias("registration"),
            F.lit("F").alias("gender"),
        )
    )
    heavy = heavy.select(
        *[F.col(f.name) if f.name in heavy.columns else F.lit(None).cast(f.dataType).alias(f.name)
          for f in base.schema.fields if f.name != "part_date"],
        F.date_format(F.timestamp_millis("ts"), "yyyyMMdd").alias("part_date"),
    )
    folder = new_folder(spark, "skewed")
    base.unionByName(heavy.select(*base.columns)).repartition(6).write.parquet(f"{folder}/listen_log.parquet")
    spark.read.parquet(f"{medium}/page_kinds.parquet").write.parquet(f"{folder}/page_kinds.parquet")
    return folder


SPLITTING = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
}


@pytest.mark.parametrize("job", [attach_user_features, churned_so_far, enrich_events, label_churn])
def test_events_of_a_heavy_account_are_split(spark, medium, job):
    folder = _skewed_folder(spark, medium)
    before = {k: spark.conf.get(k, None) for k in SPLITTING}
    try:
        for k, v in SPLITTING.items():
            spark.conf.set(k, v)
        got = job(spark, folder)
        got.collect()
        assert "skew=true" in got._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert compare(got, folder, statement(job.__name__)) == []
