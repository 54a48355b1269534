"""Stream jobs on a replayed topic archive: restarts, replays, stream equals batch."""

import pytest
from pyspark.sql import functions as F

from churnflow.plans.inputs import topic_records
from churnflow.schema import  TABLE_COLUMNS
from churnflow.sources.table import (
     read_event_path,
)
from churnflow.sources.workspace import new_folder
from churnflow.streaming import ingest as st


def _archive_parts(spark, data_dir, parts=2):
    """The topic's records split by offset range into ``parts`` archive writes."""
    records = topic_records(spark, data_dir)
    top = records.agg(F.max("offset")).first()[0] + 1
    step = -(-top // parts)
    return [records.where((F.col("offset") >= i * step) & (F.col("offset") < (i + 1) * step)) for i in range(parts)]


def _append(part, path, per_file=200):
    part.repartitionByRange(4, "partition", "offset").write.mode("append").option(
        "maxRecordsPerFile", per_file
    ).parquet(path)


def _same(left, right):
    return left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_console_tap_prints_every_row(spark, capsys):
    made = spark.range(3000).withColumn("page", F.lit(None).cast("string"))
    st.print_batch(made, 0)
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == 3000 and lines[0] == '{"id":0,"page":null}'


def test_event_files_stream_like_a_batch_load(spark, small):
    from churnflow.sources.files import read_event_files
    from churnflow.sources.table import to_storage_layout as layout

    files, target, cp = (new_folder(spark, n) for n in ("files", "landed-files", "cp"))
    text = F.regexp_replace(F.col("value").cast("string"), r"^\s+|\s+$", "")
    topic_records(spark, small).select(text.alias("value")).repartition(4).write.text(files)
    stream = layout(read_event_files(spark, files, streaming=True, max_files_per_trigger=1))
    query = (
        stream.writeStream.format("parquet").partitionBy("part_date").option("path", target)
        .option("checkpointLocation", cp).trigger(availableNow=True).start()
    )
    progress = st.drain(query)
    assert len(progress) >= 4
    landed = read_event_path(spark, target).select(*TABLE_COLUMNS)
    batch = layout(read_event_files(spark, files))
    assert landed.exceptAll(batch).count() == 0 and batch.exceptAll(landed).count() == 0
