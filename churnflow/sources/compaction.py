"""Merging the small files that many loads leave in the days of the event table.

A merge goes through three steps, and readers see every row once after each of them:

1. the rows of a day's small loads are written again as one load, which nobody reads yet;
2. one record names the loads that it holds, which exchanges them for all readers at once;
3. the catalog follows.

A merge that was stopped before its record leaves a load that is never read.
Loads that arrive meanwhile are in no record and stay as they are.
"""

from __future__ import annotations

import uuid
from collections import defaultdict

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from churnflow.schema import LOAD_COLUMN, PARTITION_COLUMN, TABLE_COLUMNS
from churnflow.sources import table as tbl

FILE_BYTES = 256 << 20


def small_loads(spark: SparkSession, location: str, file_bytes: int = FILE_BYTES) -> dict[str, tuple[list[str], int]]:
    """For each day with something to merge, the loads with small files and the number of files they need.

    A load counts as small if its files are under half of ``file_bytes`` on
    average. Only file footers are read, and the driver gets one row per folder.
    Folders whose misfiled rows were moved by a repair are left out: the repair
    may still have to finish them.
    """
    files = tbl._read_loads(spark, location).groupBy(PARTITION_COLUMN, LOAD_COLUMN, "_metadata.file_path").agg(F.max("_metadata.file_size").alias("bytes"))
    folders = files.groupBy(PARTITION_COLUMN, LOAD_COLUMN).agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes")).collect()
    loads = {r[LOAD_COLUMN] for r in folders}
    days = defaultdict(list)
    for r in folders:
        moved = f"{r[LOAD_COLUMN]}-{tbl.MOVED}-{r[PARTITION_COLUMN] or 'none'}"
        if 2 * r["bytes"] < file_bytes * r["files"] and moved not in loads:
            days[r[PARTITION_COLUMN] or tbl.NO_DAY].append(r)
    needed = {day: -(-sum(r["bytes"] for r in rows) // file_bytes) for day, rows in days.items()}
    return {day: (sorted(r[LOAD_COLUMN] for r in rows), needed[day]) for day, rows in days.items() if sum(r["files"] for r in rows) > needed[day]}


def _record(spark: SparkSession, location: str, number: int, name: str, folders: list[tuple[str, str]]) -> None:
    """Exchange the folders for the merged load: the one file appears as a whole or not at all."""
    rows = [(number, name, None if day == tbl.NO_DAY else day, load) for day, load in folders]
    spark.createDataFrame(rows, tbl.MERGE_SCHEMA).coalesce(1).write.parquet(f"{location.rstrip('/')}/{tbl.MERGES}/{name}")


def compact_event_table(spark: SparkSession, table: str, file_bytes: int = FILE_BYTES) -> list[str]:
    """Merge each day's small files into as few as its size needs; returns the days that changed.

    Days with nothing to merge keep their files. Streams, appends and readers
    can go on meanwhile. If the merge is stopped at any point, call it again. The
    folders it replaces are not removed, since a reader may still be at work in
    them; :func:`replaced_folders` lists them for the storage's own clean-up.
    """
    location = tbl.table_location(spark, table)
    days = small_loads(spark, location, file_bytes)
    if days:
        folders = [(day, load) for day, (loads, _) in sorted(days.items()) for load in loads]
        number = max((r["number"] for r in tbl.merge_records(spark, location)), default=0) + 1
        name = f"merged-{uuid.uuid4().hex}"
        rows = tbl._read_loads(spark, location).where(tbl.in_folders(folders)).select(*TABLE_COLUMNS)
        files = F.create_map(*[F.lit(x) for day, (_, needed) in days.items() for x in (day, needed)])
        file = F.pmod(F.xxhash64("ts", "userid", "sessionid", "iteminsession"), files[F.coalesce(PARTITION_COLUMN, F.lit(tbl.NO_DAY))])
        tbl.write_load(rows.repartition(PARTITION_COLUMN, file), location, name)
        _record(spark, location, number, name, folders)
    tbl.sync_catalog(spark, table)
    return sorted(days)


def replaced_folders(spark: SparkSession, table: str) -> list[str]:
    """Paths of all folders that no new reader opens, because a merged load holds their rows."""
    location = tbl.table_location(spark, table).rstrip("/")
    skipped, _ = tbl.merged_loads(spark, location)
    return [f"{location}/{PARTITION_COLUMN}={day}/{LOAD_COLUMN}={load}" for day, load in sorted(skipped)]
