"""Allow and block rules for URLs, applied by a sort-merge range join.

A rule names a host, with all its subdomains, and the beginning of a path. With
the host's labels reversed, ``example.org/en/`` becomes ``org.example/en/``, and
all URLs it fits lie in one interval of the sorted keys. A URL gets one key for
each number of host labels that rules have. Rules and keys are sorted together
over the whole cluster; a sweep through each range keeps a stack of the rules
whose interval is open, the longest on top.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.sources.workspace import shared_root


def host_and_path(url: str) -> tuple[Column, Column]:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#`` (A-Z as a-z), and the path after it."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit("/"), path)


def _sweep(carried):
    """The longest open rule for each URL key; ``carried``: rules open where a range begins."""

    def run(batches):
        stack = None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                key = row["key"] or ""
                if stack is None:
                    stack = sorted(carried.get(row["part"], ()))
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if row["verdict"] is not None:
                    if not stack or stack[-1][0] != key:
                        stack.append((key, row["host"], row["path"], row["verdict"]))
                    continue
                _, host, path, verdict = stack[-1] if stack else (None, None, "", None)
                best = host and {"size": len(host + path), "host_size": len(host), "rule": host + path, "verdict": verdict}
                out.append({name: row[name] for name in ("page_id", "host", "path", "keys")} | {"best": best})
            yield pa.RecordBatch.from_pylist(out, schema=_SWEPT)

    return run


_BEST = pa.struct([("size", pa.int32()), ("host_size", pa.int32()), ("rule", pa.string()), ("verdict", pa.string())])
_SWEPT = pa.schema([("page_id", pa.int64()), ("host", pa.string()), ("path", pa.string()), ("keys", pa.int32()), ("best", _BEST)])


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """The rule and verdict of every URL: (page_id, host, path, rule, verdict).

    ``rules`` has host, path and verdict. A rule fits its host and all
    subdomains if the URL's path starts with the rule's; the longest one (host
    and path together) decides, of equally long ones the one with the longer
    host. Of rules given twice, ``block`` counts. Without a fitting rule the
    rule is NULL and the verdict ``default``. One row per page, repeated rows
    included. A NULL URL, or one without ``://``, has an empty host and path.
    Rules with a NULL are left out; other columns are ignored.
    """
    spark = pages.sparkSession
    shared_root(spark)  # the range boundaries must stay as they are, so the ranges are checkpointed
    labels = F.split("host", r"\.", -1)
    rules = rules.dropna(subset=["host", "path", "verdict"]).groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    rules = rules.select(_key(labels, F.col("path")).alias("key"), "host", "path", F.lit(None).cast("long").alias("page_id"), F.lit(0).alias("keys"), "verdict")
    # Host names have few labels, so this list is short however many rules there are.
    depths = [r[0] for r in rules.select(F.size(labels)).distinct().collect()]
    longest = rules.agg(F.max(F.length("key"))).first()[0] or 1

    urls = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"))
    urls = urls.select("page_id", *(c.alias(n) for c, n in zip(host_and_path("url"), ("host", "path"))))
    fitting = F.filter(F.array(*map(F.lit, depths)).cast("array<int>"), lambda d: d <= F.size(labels))
    urls = urls.withColumn("depths", fitting).select("*", F.greatest(F.size("depths"), F.lit(1)).alias("keys"), F.explode_outer("depths").alias("depth"))
    key = _key(F.slice(labels, F.size(labels) - F.col("depth") + 1, F.col("depth")), F.col("path"))
    urls = urls.select(key.alias("key"), "host", "path", "page_id", "keys", F.lit(None).cast("string").alias("verdict"))
    # Page ids split a key that many pages share; the NULL id of a rule puts it before its URLs.
    order = ["key", F.col("verdict").isNull(), "page_id"]
    ranges = urls.union(rules).repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    ranges = ranges.withColumn("part", F.spark_partition_id())

    # Rules open at the start of a range are beginnings of its first key, no longer than any rule's: a few for each range.
    first = ranges.groupBy("part").agg(F.min("key").alias("first"))
    begun = first.select("part", F.explode(F.expr(f"transform(sequence(1, greatest(1, least(length(first), {longest}))), n -> left(first, n))")).alias("key"))
    carried: dict[int, list[tuple]] = {}
    for row in begun.join(rules, "key").select("part", "key", "host", "path", "verdict").collect():
        carried.setdefault(row[0], []).append(tuple(row[1:]))

    swept = ranges.mapInArrow(_sweep(carried), "page_id long, host string, path string, keys int, best struct<size:int,host_size:int,rule:string,verdict:string>")
    judged = swept.groupBy("page_id", "host", "path", "keys").agg(F.max("best").alias("best"), F.count("*").alias("n"))
    judged = judged.withColumn("copy", F.explode(F.sequence(F.lit(1), (F.col("n") / F.col("keys")).cast("int"))))
    return judged.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
