"""The day-partitioned Parquet event table and saved result tables.

The event table has two partition columns: the UTC day of the event and the load
that brought it. Every writer (batch append, stream, repair) overwrites only
folders of its own load, so writers never disturb each other, and a load that is
written again replaces itself. Readers see the event columns and the day.

Loads of a day can be merged (``churnflow.sources.compaction``). A merge adds a
load of its own and then a record of the loads it holds; from then on readers
skip those. Their folders stay, so nothing disappears under a running reader, and
a micro-batch that is written again into such a folder adds nothing.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from churnflow.functions import partition_date
from churnflow.schema import EVENT_COLUMNS, LOAD_COLUMN, PARTITION_COLUMN, STORED_SCHEMA, TABLE_COLUMNS

#: Folder name that Spark gives to a NULL partition value.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"
#: Folder of the merge records, hidden from scans of the table.
MERGES = "_merges"
MERGE_SCHEMA = "number long, merged_as string, part_date string, load_id string"
#: Loads that hold merged ones; without a record they are remains of a merge that was stopped.
MERGED_LOAD = "^merged-[0-9a-f]{32}$"
#: Stands between load and day in the names of loads that a repair moved.
MOVED = "from"


def to_storage_layout(df: DataFrame) -> DataFrame:
    """The 18 event columns in stored order, selected by name, plus ``part_date``
    recomputed as the UTC day of ``ts`` (``yyyyMMdd``; NULL when ``ts`` is NULL)."""
    return df.select(*EVENT_COLUMNS, partition_date("ts").alias(PARTITION_COLUMN))


def create_event_table(
    spark: SparkSession, table: str, location: str, replace: bool = False
) -> None:
    """Create the event table at ``location`` if absent, with the loads already stored there.

    ``replace`` first forgets an existing definition of the same name; its files
    stay where they are, so a fresh start should also use a fresh location.
    """
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    if spark.catalog.tableExists(table):
        return
    _replace_folders(spark.createDataFrame([], STORED_SCHEMA), location)  # makes sure that the folder exists
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in STORED_SCHEMA.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) "
        f"USING parquet PARTITIONED BY ({PARTITION_COLUMN}, {LOAD_COLUMN}) LOCATION '{location}'"
    )
    sync_catalog(spark, table)


def write_load(df: DataFrame, location: str, load_id: str, table: str | None = None) -> None:
    """Write rows that carry their ``part_date`` as one load of the table at ``location``.

    Writing the same rows again under the same ``load_id`` replaces them.
    With ``table``, the new folders are made known to the catalog.
    """
    if not re.fullmatch(r"[\w.-]+", load_id, re.ASCII):
        raise ValueError(f"a load id has only letters, digits, '_', '.' and '-': {load_id!r}")
    _replace_folders(df.select(*TABLE_COLUMNS, F.lit(load_id).alias(LOAD_COLUMN)), location)
    if table:
        _register(df.sparkSession, table, location, load_id)


def _replace_folders(rows: DataFrame, location: str) -> None:
    """Overwrite exactly the ``(part_date, load_id)`` folders that ``rows`` have rows for."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COLUMN, LOAD_COLUMN)
        .parquet(location)
    )


def _register(spark: SparkSession, table: str, location: str, load_id: str) -> None:
    """Add the folders of one load to the catalog; other folders are not listed."""
    folders = f"{location.rstrip('/')}/{PARTITION_COLUMN}=*/{LOAD_COLUMN}={load_id}"
    try:
        files = spark.read.schema(STORED_SCHEMA).option("basePath", location).parquet(folders).inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return  # a load without rows has no folders
    days = {unquote(re.search(f"/{PARTITION_COLUMN}=([^/]*)/", name)[1]) for name in files}
    merged, _ = merged_loads(spark, location)
    new = sorted((day, load_id) for day in days if (day, load_id) not in merged)
    if new:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(map(_partition, new))}")
    spark.catalog.refreshTable(table)


def _partition(folder: tuple[str, str]) -> str:
    """SQL for the partition of a day's folder name and a load."""
    day, load_id = folder
    return f"PARTITION ({PARTITION_COLUMN}={'NULL' if day == NO_DAY else repr(day)}, {LOAD_COLUMN}='{load_id}')"


def sync_catalog(spark: SparkSession, table: str) -> None:
    """Let the catalog know exactly the folders that readers should see."""
    spark.catalog.recoverPartitions(table)
    merged, valid = merged_loads(spark, table_location(spark, table))
    known = [re.search(f"{PARTITION_COLUMN}=(.*)/{LOAD_COLUMN}=(.*)", r[0]) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    folders = [(NO_DAY if m[1] == "null" else unquote(m[1]), unquote(m[2])) for m in known]
    hidden = [f for f in folders if f in merged or (re.match(MERGED_LOAD, f[1]) and f[1] not in valid)]
    if hidden:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(map(_partition, hidden))}")
    spark.catalog.refreshTable(table)


def merge_records(spark: SparkSession, location: str) -> list[Row]:
    """All merge records of the table at ``location``: one for each merged folder."""
    try:
        return spark.read.schema(MERGE_SCHEMA).parquet(f"{location.rstrip('/')}/{MERGES}/*").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def merged_loads(spark: SparkSession, location: str) -> tuple[set[tuple[str, str]], set[str]]:
    """The ``(day, load)`` folders that readers skip, and the merged loads that they read instead.

    Of two merges that ran at once and hold the same folder, the one with the
    smaller number and name counts, and so does nothing built on the other.
    """
    merges: dict[tuple[int, str], set[tuple[str, str]]] = {}
    for r in merge_records(spark, location):
        merges.setdefault((r["number"], r["merged_as"]), set()).add((r[PARTITION_COLUMN] or NO_DAY, r[LOAD_COLUMN]))
    skipped: set[tuple[str, str]] = set()
    valid: set[str] = set()
    for (_, name), folders in sorted(merges.items()):
        if not folders & skipped and all(load in valid or not re.match(MERGED_LOAD, load) for _, load in folders):
            skipped |= folders
            valid.add(name)
    return skipped, valid


def in_folders(folders: Iterable[tuple[str, str]]) -> Column:
    """Rows of the given ``(day, load)`` folders. The condition uses partition columns
    alone, so that Spark opens no other folder."""
    names = ", ".join(f"'{day}/{load}'" for day, load in sorted(folders))
    return F.expr(f"concat(coalesce({PARTITION_COLUMN}, '{NO_DAY}'), '/', coalesce({LOAD_COLUMN}, '')) in ({names or 'null'})")


def append_events(
    df: DataFrame, table: str, files_per_day: int | None = None, load_id: str | None = None
) -> None:
    """Append events to the table, routing each row to the partition of its own day.

    Columns are matched by name through :func:`to_storage_layout`, so a batch
    whose columns come in another order is never shifted. Spark gathers small
    days into few files and splits large ones over many tasks; ``files_per_day``
    sets a number of hash buckets per day instead. Each call is a load of its
    own and adds its rows. After a call that failed, calling again with the same
    ``load_id`` leaves no row twice.
    """
    out = to_storage_layout(df)
    if files_per_day:
        bucket = F.pmod(F.xxhash64("userid", "ts", "sessionid", "iteminsession"), F.lit(int(files_per_day)))
        out = out.repartition(F.col(PARTITION_COLUMN), bucket)
    else:
        out = out.hint("rebalance", PARTITION_COLUMN)
    insert_stored_rows(out, table, load_id)


def insert_stored_rows(df: DataFrame, table: str, load_id: str | None = None) -> None:
    """Append rows that already carry their ``part_date``, keeping it as it is."""
    write_load(df, table_location(df.sparkSession, table), load_id or f"append-{uuid.uuid4().hex}", table)


def read_event_table(spark: SparkSession, table: str) -> DataFrame:
    """Scan the event table as it stands, after refreshing its file listing so
    that files added by other writers are seen."""
    return read_event_path(spark, table_location(spark, table))


def read_event_path(spark: SparkSession, path: str) -> DataFrame:
    """Scan a day-partitioned event folder with ``part_date`` kept as text."""
    return _read_loads(spark, path).select(*TABLE_COLUMNS)


def _read_loads(spark: SparkSession, path: str) -> DataFrame:
    """Rows with their load, without what merged loads hold already."""
    spark.catalog.refreshByPath(path)
    skipped, valid = merged_loads(spark, path)
    events = spark.read.schema(STORED_SCHEMA).parquet(path)
    load = F.coalesce(LOAD_COLUMN, F.lit(""))
    events = events.where(~load.rlike(MERGED_LOAD) | load.isin(sorted(valid)))
    return events.where(~in_folders(skipped)) if skipped else events


def load_family(load_id: str) -> str:
    """The load that brought the rows of a load: its own name, or for rows that a repair moved, the name they came from."""
    return re.sub(f"(-{MOVED}-([0-9]+|none))+$", "", load_id)


def written_loads(spark: SparkSession, path: str) -> list[str]:
    """Names of all loads as they were written, merged or not, without those that hold merged ones."""
    spark.catalog.refreshByPath(path)
    loads = spark.read.schema(STORED_SCHEMA).parquet(path).select(LOAD_COLUMN).distinct().collect()
    return sorted(r[0] for r in loads if r[0] and not re.match(MERGED_LOAD, load_family(r[0])))


def read_written_loads(spark: SparkSession, path: str, loads: list[str]) -> DataFrame:
    """Rows of the given loads, from their own folders."""
    events = spark.read.schema(STORED_SCHEMA).parquet(path)
    return events.where(F.col(LOAD_COLUMN).isin(loads)).select(*TABLE_COLUMNS)


def save_table(df: DataFrame, table: str, location: str | None = None) -> DataFrame:
    """Overwrite a saved Parquet table (e.g. the feature table) and return a scan of it.

    Reading the written table back cuts the lineage, so later jobs start from
    the stored rows instead of recomputing the plan.
    """
    writer = df.write.format("parquet").mode("overwrite")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)


def table_location(spark: SparkSession, table: str) -> str:
    """Storage folder of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return next(r["data_type"] for r in rows if r["col_name"] == "Location")


def repair_partition_dates(spark: SparkSession, table: str) -> list[str | None]:
    """Move rows whose ``part_date`` is not the UTC day of their ``ts``.

    Only folders that hold misfiled rows are rewritten. Their misfiled rows are
    first written to the right days, under a load named after the folder they
    come from; then the folder is rewritten without them. A repair that stopped
    in between shows the moved rows twice until it is called again: it then
    writes the same folders again, so that no row is lost or doubled. Rows that
    other writers add meanwhile are in folders of their own. Returns the days
    that held misfiled rows.
    """
    location = table_location(spark, table)
    events = _read_loads(spark, location)
    right_day = partition_date("ts")
    filed = F.col(PARTITION_COLUMN).eqNullSafe(right_day)
    # One row for each folder with misfiled rows: bounded by the folders, not the rows.
    folders = (
        events.groupBy(PARTITION_COLUMN, LOAD_COLUMN)
        .agg(F.count_if(~filed).alias("misfiled"), F.count_if(filed).alias("filed"))
        .where("misfiled > 0")
        .collect()
    )
    if not folders:
        return []
    touched = events.where(in_folders((r[PARTITION_COLUMN] or NO_DAY, r[LOAD_COLUMN]) for r in folders))
    origin = F.concat_ws("-", LOAD_COLUMN, F.lit(MOVED), F.coalesce(PARTITION_COLUMN, F.lit("none")))
    moved = touched.where(~filed).select(*EVENT_COLUMNS, right_day.alias(PARTITION_COLUMN), origin.alias(LOAD_COLUMN))
    _replace_folders(moved, location)
    # Spark writes all new files before it exchanges the folders it reads here.
    _replace_folders(touched.where(filed), location)
    nothing = spark.createDataFrame([], STORED_SCHEMA).select(*EVENT_COLUMNS)
    for row in folders:
        if not row["filed"]:
            day = f"{PARTITION_COLUMN}={row[PARTITION_COLUMN] or NO_DAY}"
            nothing.write.mode("overwrite").parquet(f"{location.rstrip('/')}/{day}/{LOAD_COLUMN}={row[LOAD_COLUMN]}")
    sync_catalog(spark, table)
    return sorted({r[PARTITION_COLUMN] for r in folders}, key=lambda day: (day is not None, day or ""))
