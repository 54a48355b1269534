"""Selects documents so that their sources reach target weights.

Sources form a tree, for example domain, language, source. The word budget runs
down the tree by weight. A node can use at most its supply times ``epochs``;
what it can't use goes to its siblings first, and up the tree only when all of
them are full. Each leaf then takes the first documents of a seeded shuffle,
epoch after epoch, until its budget is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnflow.llm.storage import stored

_BINS = 4096


def word_count(text: Column) -> Column:
    """Words of a text, taken as its blanks and line breaks plus one; 0 without text."""
    gaps = F.length(text) - F.length(F.replace(F.replace(text, F.lit(" "), F.lit("")), F.lit("\n"), F.lit("")))
    return F.when(F.length(text) > 0, gaps + 1).otherwise(0).cast("long")


def share_budget(leaves: DataFrame, levels: list[str], total: float | None, epochs: int, weights: dict[tuple[str, ...], float], share: float = 1.0) -> DataFrame:
    """Adds each leaf's ``budget`` in words to a table of leaves with their ``supply``.

    ``weights`` gives a node's weight among its siblings by its path; a node
    that isn't named weighs 1, and one of weight 0 or less gets nothing.
    """
    table = F.create_map(*(F.lit(x) for path, w in weights.items() for x in ("\x00".join(path), float(w)))) if weights else None
    path = lambda depth: F.concat_ws("\x00", *levels[:depth])
    weight = lambda depth: F.coalesce(table[path(depth)], F.lit(1.0)) if weights else F.lit(1.0)
    leaves = leaves.withColumn("cap", F.col("supply").cast("double") * epochs)
    for depth in range(1, len(levels) + 1):
        leaves = leaves.withColumn("cap", F.when(weight(depth) > 0, F.col("cap")).otherwise(0.0))
    leaves = leaves.where("cap > 0")
    wanted = F.sum("supply") * share if total is None else F.lit(float(total))
    nodes = leaves.agg(F.least(wanted, F.sum("cap")).cast("double").alias("budget"))
    for depth in range(1, len(levels) + 1):
        children = leaves.groupBy(*levels[:depth]).agg(F.sum("cap").alias("cap"), *([F.first("supply").alias("supply")] if depth == len(levels) else []))
        # One row, or one per parent: a sum over the children's own leaves.
        children = children.join(nodes, levels[: depth - 1]) if depth > 1 else children.join(F.broadcast(nodes))
        family = Window.partitionBy(*levels[: depth - 1]) if depth > 1 else Window.partitionBy(F.lit(0))
        order = family.orderBy(F.col("cap") / F.col("w"), *levels[:depth])
        level = (F.col("budget") - (F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("cap"))) / F.sum("w").over(order.rowsBetween(0, Window.unboundedFollowing))
        children = children.withColumn("w", weight(depth)).withColumn("level", level).withColumn("full", F.col("cap") <= F.col("level") * F.col("w") * (1 + 1e-12))
        level = F.max(F.when(~F.col("full"), F.col("level"))).over(family)
        nodes = children.withColumn("budget", F.when(F.col("full"), F.col("cap")).otherwise(level * F.col("w"))).drop("cap", "w", "level", "full")
    return nodes


def mix_sources(docs: DataFrame, levels: dict[str, str], weights: dict[tuple[str, ...], float], total: float | None = None, share: float = 1.0, epochs: int = 1, seed: int = 17) -> DataFrame:
    """Documents chosen for the target mix, with their leaf, ``mix_words`` and ``mix_epoch``.

    ``levels`` names the tree's levels from the top, each with the SQL
    expression that gives it; NULL counts as ``unknown``. ``total`` is the budget in words, by
    default ``share`` of all words in ``docs``. A document chosen in several epochs comes
    once for each, numbered from 0. Equal rows are chosen or left together, so
    a leaf stays below its budget by less than the next document's copies.
    Documents without text are never chosen. All columns of ``docs`` are kept;
    the added ones begin with ``mix_`` and
    replace columns that do.
    """
    names = [f"mix_{name}" for name in levels]
    key = F.xxhash64(F.lit(seed), "doc_id", F.length("text"), F.substring("text", 1, 64))
    docs = docs.drop(*(c for c in docs.columns if c.startswith("mix_")))
    marked = docs.withColumns({n: F.coalesce(F.expr(c).cast("string"), F.lit("unknown")) for n, c in zip(names, levels.values())})
    marked = marked.withColumns({"mix_words": word_count(F.col("text")), "mix_key": key}).where("mix_words > 0")
    light = stored(marked.groupBy(*names, F.shiftright("mix_key", 52).alias("bin")).agg(F.sum("mix_words").alias("words")), "supply")
    leaves = light.groupBy(*names).agg(F.sum("words").alias("supply"))
    budget = share_budget(leaves, names, total, epochs, weights, share)
    budget = budget.withColumn("whole", F.floor(F.col("budget") / F.col("supply") + 1e-9))
    budget = budget.withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("whole") * F.col("supply")))

    # The bin in which a leaf's budget ends, then the last key before its end.
    upto = F.sum("words").over(Window.partitionBy(*names).orderBy("bin"))
    bins = light.withColumn("upto", upto).join(budget, names).where("upto > rest and upto - words <= rest")
    bins = stored(bins.select(*names, "whole", "rest", "bin", (F.col("upto") - F.col("words")).alias("before")), "last-bins")
    last = marked.select(*names, "mix_key", "mix_words").join(bins, names).where("shiftright(mix_key, 52) = bin")
    last = last.groupBy(*names, "mix_key", "rest", "before").agg(F.sum("mix_words").alias("words"))
    upto = F.col("before") + F.sum("words").over(Window.partitionBy(*names).orderBy("mix_key"))
    last = last.withColumn("upto", upto).where("upto <= rest").groupBy(*names).agg(F.max("mix_key").alias("cut"))
    ends = bins.join(last, names, "left").select(*names, F.col("whole").alias("mix_whole"), F.col("bin").alias("mix_bin"), F.col("cut").alias("mix_cut"))
    ends = stored(ends, "ends")
    in_rest = (F.shiftright("mix_key", 52) < F.col("mix_bin")) | F.coalesce(F.col("mix_key") <= F.col("mix_cut"), F.lit(False))
    chosen = marked.join(ends, names).withColumn("mix_copies", F.col("mix_whole").cast("int") + in_rest.cast("int")).where("mix_copies > 0")
    chosen = chosen.withColumn("mix_epoch", F.explode(F.sequence(F.lit(0), F.col("mix_copies") - 1)))
    return chosen.select(*docs.columns, *names, "mix_words", "mix_epoch")
