"""Structured Streaming jobs over the event topic.

The landing job decodes each record, adds its day partition and writes the
micro-batch into the event table as a load of its own, named after the stream and
the batch id. A batch that runs again after a failure replaces its own rows, and
the table may hold, and go on receiving, rows from other writers.
:func:`ingest_batches` hands each decoded micro-batch and its id to any writer.

Both resume from their checkpoint after a stop. Checkpoints record offsets, so
a new checkpoint must go with a new target, or rows would be written twice.
Records arrive in any order; a late event lands in the partition of its own
``ts``, so no watermark or state is needed.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnflow.schema import CHURN_PAGE
from churnflow.sources.table import create_event_table, to_storage_layout, write_load
from churnflow.sources.topic import decode_events

_PROGRESS_FILES = "spark.sql.streaming.checkpointFileManagerClass"


def landed_events(raw: DataFrame) -> DataFrame:
    """Raw topic records -> stored event rows with their day partition."""
    return to_storage_layout(decode_events(raw))


@contextmanager
def quick_local_progress(spark: SparkSession, folder: str) -> Iterator[None]:
    """Small micro-batches go faster for streams that start and end inside, if ``folder`` is on a local disk.

    Spark's default way to keep progress there starts outside programs for every file it
    writes. Hadoop's plain file calls do the same without them. Other storage keeps the default.
    """
    if not os.path.isdir(folder.removeprefix("file:")):
        yield
        return
    before = spark.conf.get(_PROGRESS_FILES, None)
    spark.conf.set(_PROGRESS_FILES, "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_PROGRESS_FILES)
        else:
            spark.conf.set(_PROGRESS_FILES, before)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**trigger) if trigger else writer


def ingest_stream(
    raw: DataFrame,
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
    table: str | None = None,
) -> StreamingQuery:
    """Land a stream of topic records in the event table stored at ``target``.

    ``trigger`` takes the keyword of ``DataStreamWriter.trigger``, e.g.
    ``{"processingTime": "20 seconds"}`` or ``{"availableNow": True}``.
    Records per micro-batch are capped by the source (``max_offsets`` of
    :func:`read_event_topic`). With ``table``, the event table is created over
    the target folder if absent, and every batch is made known to the catalog.
    """
    if table:
        create_event_table(raw.sparkSession, table, target)
    return ingest_batches(raw, checkpoint, batch_writer(target, stream_id(checkpoint), table), trigger, query_name)


def stream_id(checkpoint: str) -> str:
    """A name for the stream that keeps its progress at ``checkpoint``, the same after every restart."""
    return f"stream-{hashlib.sha256(checkpoint.rstrip('/').encode()).hexdigest()[:16]}"


def batch_writer(target: str, stream: str, table: str | None = None) -> Callable[[DataFrame, int], None]:
    """A micro-batch writer for the event table that is idempotent on the batch id.

    Running a batch id of the same ``stream`` again replaces that batch's rows
    and leaves every other row alone.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_load(batch, target, f"{stream}-{batch_id}", table)

    return write


def ingest_batches(
    raw: DataFrame,
    checkpoint: str,
    write_batch: Callable[[DataFrame, int], None],
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Decode each micro-batch and pass it with its batch id to ``write_batch``."""
    writer = (
        landed_events(raw)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, trigger).start()


def print_batch(batch: DataFrame, batch_id: int) -> None:
    """Print every row of a micro-batch in full, as JSON, holding one partition at a time."""
    for row in batch.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).toLocalIterator():
        print(row[0], flush=True)


def tap_stream(
    decoded: DataFrame,
    sink: str = "console",
    trigger: dict | None = None,
    query_name: str | None = None,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """A second query that shows decoded rows untruncated, for inspection.

    ``sink`` is ``console`` for a live look or ``memory`` (with
    ``query_name``) to keep the shown rows in a queryable table.
    """
    writer = decoded.writeStream.outputMode("append")
    writer = writer.foreachBatch(print_batch) if sink == "console" else writer.format(sink)
    if query_name:
        writer = writer.queryName(query_name)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def cancellations(raw: DataFrame) -> DataFrame:
    """Confirmed cancellations of known users, keyed by topic position."""
    ev = decode_events(raw, keep=["partition", "offset"])
    known = F.col("userid").isNotNull() & (F.col("userid") != F.lit(""))
    return ev.where((F.col("page") == F.lit(CHURN_PAGE)) & known).select(
        "partition", "offset", "userid", "ts", "level"
    )


def stream_cancellations(
    raw: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Emit confirmed cancellations as they arrive to a Parquet folder, exactly once."""
    writer = (
        cancellations(raw)
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, trigger).start()


def drain(query: StreamingQuery) -> list[dict]:
    """Wait for a query started with an ``availableNow`` trigger; return its
    per-batch progress reports."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return list(query.recentProgress)

