"""Exploration: how users who churn differ from users who stay.

Distinct-user counts are computed by first reducing events to one row per
user and cell (a partial aggregation that combines map-side), so no distinct
set of raw events is ever held by one task. Per-user churn labels are spread
over a user's few cells with a window that sees at most one row per cell of
that user. Summary statistics (histograms, quartiles, correlations) are
aggregated on the cluster; only their small results are returned.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnflow.functions import churn_flag, days_between, device_family, event_date, location_region
from churnflow.operators.events import user_churn
from churnflow.operators.features import page_column
from churnflow.schema import CHURN_PAGE, FEATURE_PAGES, check_feature_pages


def users_by(ev: DataFrame, dims: dict[str, Column], with_churn: bool = False) -> DataFrame:
    """Distinct users per combination of dimensions (NULL is its own group).

    ``dims`` maps output names to expressions. With ``with_churn`` the user's
    churn label becomes a last dimension, ``churn_user``. A user counts in every
    cell where they have an event.
    """
    cells = ev.groupBy("userid", *[v.alias(k) for k, v in dims.items()]).agg(
        F.max(churn_flag("page")).alias("_c")
    )
    keys = list(dims)
    if with_churn:
        cells = cells.withColumn(
            "churn_user", F.max("_c").over(Window.partitionBy("userid")).cast("int")
        )
        keys.append("churn_user")
    return cells.groupBy(*keys).agg(F.count(F.lit(1)).alias("users"))


def users_by_level_churn(ev: DataFrame) -> DataFrame:
    """Distinct users per level and churn label."""
    return users_by(ev, {"level": F.col("level")}, with_churn=True)


def users_by_gender_level(ev: DataFrame) -> DataFrame:
    """Distinct users per gender and level."""
    return users_by(ev, {"gender": F.col("gender"), "level": F.col("level")})


def users_by_device_level(ev: DataFrame) -> DataFrame:
    """Distinct users per device family and level."""
    return users_by(ev, {"device": device_family("useragent"), "level": F.col("level")})


def users_by_region_churn(ev: DataFrame) -> DataFrame:
    """Distinct users per location region and churn label."""
    return users_by(ev, {"region": location_region("location")}, with_churn=True)


def approx_users_by(
    ev: DataFrame, dims: dict[str, Column], with_churn: bool = False, rsd: float = 0.01
) -> DataFrame:
    """Approximate distinct users per cell with HyperLogLog++ sketches.

    Sketches merge map-side, so memory per cell is fixed whatever the number
    of users. The estimate is kept between 1 and the cell's row count. For the
    churn label, events are first reduced to one row per user and cell.
    """
    keys = list(dims)
    cells = ev.select("userid", "page", *[v.alias(k) for k, v in dims.items()])
    rows = F.count(F.lit(1))
    if with_churn:
        cells = cells.groupBy("userid", *keys).agg(F.max(churn_flag("page")).alias("_c"), rows.alias("_rows"))
        cells = cells.withColumn("churn_user", F.max("_c").over(Window.partitionBy("userid")).cast("int"))
        keys.append("churn_user")
        rows = F.sum("_rows")
    est = F.approx_count_distinct("userid", rsd)
    return cells.groupBy(*keys).agg(F.least(F.greatest(est, F.lit(1)), rows).cast("bigint").alias("users"))


def approx_users_by_level_churn(ev: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per level and churn label."""
    return approx_users_by(ev, {"level": F.col("level")}, with_churn=True, rsd=rsd)


def user_crosstab(counts: DataFrame, row: str, col: str, values: list, prefix: str | None = None) -> DataFrame:
    """Wide form of a count table: one row per ``row`` value, one column per
    listed ``col`` value; empty cells stay NULL."""
    wide = counts.groupBy(row).pivot(col, values).agg(F.sum("users"))
    prefix = f"{col}_" if prefix is None else prefix
    return wide.select(
        row, *[F.col(f"`{v}`").cast("bigint").alias(f"{prefix}{v}") for v in values]
    )


def per_user_churn_stats(ev: DataFrame) -> DataFrame:
    """Per user: churn label, tenure in days, distinct sessions, mean item counter."""
    return ev.groupBy("userid").agg(
        F.max(churn_flag("page")).cast("int").alias("churn_user"),
        days_between(F.max("ts"), F.max("registration")).cast("double").alias("registered_days"),
        F.count_distinct("sessionid").alias("sessionid_count"),
        F.avg("iteminsession").alias("avg_iteminsession"),
    )


def tenure_by_churn(ev: DataFrame) -> DataFrame:
    """Per user: churn label and whole days from sign-up to the last event."""
    return ev.groupBy("userid").agg(
        F.max(churn_flag("page")).cast("int").alias("churn_user"),
        days_between(F.max("ts"), F.max("registration")).cast("double").alias("registered_days"),
    )


def sessions_by_churn(ev: DataFrame) -> DataFrame:
    """Distinct sessions per user: deduplicated per ``(userid, sessionid)`` first,
    so a heavy user is combined map-side."""
    per_session = ev.groupBy("userid", "sessionid").agg(F.max(churn_flag("page")).alias("_c"))
    return per_session.groupBy("userid").agg(
        F.max("_c").cast("int").alias("churn_user"),
        F.count("sessionid").alias("sessionid_count"),
    )


def items_by_churn(ev: DataFrame) -> DataFrame:
    """Per user: churn label and mean item-in-session counter."""
    return ev.groupBy("userid").agg(
        F.max(churn_flag("page")).cast("int").alias("churn_user"),
        F.avg("iteminsession").alias("avg_iteminsession"),
    )


def page_counts(ev: DataFrame, pages: list[str] = FEATURE_PAGES) -> DataFrame:
    """Per user, event counts of each feature page (``cnt_<Page>``) and of
    cancellation confirmations (``Churn``), zero-filled."""
    pages = check_feature_pages(pages)
    return ev.groupBy("userid").agg(
        *[F.count_if(F.col("page") == F.lit(p)).alias(page_column(p, "cnt_")) for p in pages],
        F.count_if(F.col("page") == F.lit(CHURN_PAGE)).alias("Churn"),
    )


def churn_rate(ev: DataFrame) -> DataFrame:
    """Users, churned users and their share."""
    users = user_churn(ev)
    return users.agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("churn_user").cast("bigint").alias("churned"),
    ).select(
        F.col("users"),
        F.coalesce(F.col("churned"), F.lit(0)).cast("bigint").alias("churned"),
        F.try_divide(F.col("churned").cast("double"), F.col("users")).alias("churn_rate"),
    )


def _melt(df: DataFrame, by: list[str], cols: dict[str, str], name: str, value: str) -> DataFrame:
    """Wide -> long: one row per input row and column; ``cols`` maps column -> label."""
    items = F.array(
        *[F.struct(F.lit(label).alias(name), F.col(c).cast("double").alias(value)) for c, label in cols.items()]
    )
    return df.select(*by, F.explode(items).alias("_m")).select(*by, f"_m.{name}", f"_m.{value}")


def histogram(values: DataFrame, by: list[str], bins: int = 10) -> DataFrame:
    """Equal-width histograms of ``value`` per group, over each group's own range.

    ``values`` has the group columns and ``value``; NULL values are skipped.
    Bins run 1..``bins``, the maximum falls in the last bin, empty bins count 0,
    and a group whose values are all equal gets one bin. Group ranges are a
    small table (one row per group) joined onto the values.
    """
    v = values.where(F.col("value").isNotNull())
    ranges = v.groupBy(*by).agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    ranges = ranges.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    binned = v.join(F.broadcast(ranges), on=by).select(
        *by,
        F.when(F.col("w") == 0, F.lit(1))
        .otherwise(F.least(F.floor((F.col("value") - F.col("lo")) / F.col("w")) + 1, F.lit(bins)))
        .cast("int")
        .alias("bin"),
    )
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select(
        *by,
        "lo",
        "hi",
        "w",
        F.explode(
            F.when(F.col("w") == 0, F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins)))
        ).alias("bin"),
    )
    return grid.join(counts, on=[*by, "bin"], how="left").select(
        *by,
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        F.when(F.col("w") == 0, F.col("lo")).otherwise(F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def churn_group_histogram(stats: DataFrame, bins: int = 10) -> DataFrame:
    """Histograms of tenure, sessions and mean items per user, by churn label,
    from :func:`per_user_churn_stats` (read three times: pass a stored table)."""
    metrics = {c: c for c in ("registered_days", "sessionid_count", "avg_iteminsession")}
    long = _melt(stats, ["churn_user"], metrics, "metric", "value")
    return histogram(long, ["metric", "churn_user"], bins).select(
        "metric", "churn_user", "bin", "lower", "upper", "count"
    )


def _page_count_long(counts: DataFrame, pages: list[str]) -> DataFrame:
    """Per-user page counts in long form with the churn label: (page, churn_user, cnt)."""
    labelled = counts.withColumn("churn_user", (F.col("Churn") > 0).cast("int"))
    cols = {page_column(p, "cnt_"): p for p in pages}
    return _melt(labelled, ["churn_user"], cols, "page", "cnt")


def box_stats(long: DataFrame, by: list[str], value: str = "cnt") -> DataFrame:
    """Exact quartiles (linear interpolation), IQR, 1.5 x IQR whiskers and outlier
    counts of ``value`` per group, in two passes over ``long``.

    ``percentile`` keeps a count per distinct value, so its memory follows the
    number of distinct values, not rows. The second pass joins the per-group
    fences (one row per group) and finds the whiskers. A value lies outside
    the whiskers exactly when it lies outside the fences, so outliers are
    counted in the same pass. ``long`` is read twice: pass a stored table.
    """
    x = F.col(value)
    q = long.groupBy(*by).agg(
        F.count(x).alias("n"),
        F.percentile(x, [0.25, 0.5, 0.75]).alias("_q"),
    )
    q = q.select(
        *by,
        "n",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = q.select(
        *by,
        (F.col("q1") - F.lit(1.5) * F.col("iqr")).alias("_lo"),
        (F.col("q3") + F.lit(1.5) * F.col("iqr")).alias("_hi"),
    )
    whiskers = (
        long.join(F.broadcast(fences), on=by)
        .groupBy(*by)
        .agg(
            F.min(F.when(x >= F.col("_lo"), x)).alias("whisker_low"),
            F.max(F.when(x <= F.col("_hi"), x)).alias("whisker_high"),
            F.count_if((x < F.col("_lo")) | (x > F.col("_hi"))).alias("outliers"),
        )
    )
    return q.join(whiskers, on=by, how="left").select(
        *by, "n", "q1", "median", "q3", "iqr",
        F.col("whisker_low").cast("double").alias("whisker_low"),
        F.col("whisker_high").cast("double").alias("whisker_high"),
        F.coalesce(F.col("outliers"), F.lit(0)).cast("bigint").alias("outliers"),
    )


def page_box_stats(counts: DataFrame, pages: list[str] = FEATURE_PAGES) -> DataFrame:
    """Quartiles and whiskers of per-user page counts (the output of
    :func:`page_counts`, best stored), churned versus retained."""
    return box_stats(_page_count_long(counts, pages), ["page", "churn_user"])


def approx_page_box_stats(
    ev: DataFrame, pages: list[str] = FEATURE_PAGES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quartiles of per-user page counts by churn label.

    ``percentile_approx`` keeps a mergeable summary of bounded size; its rank
    error is at most ``1 / accuracy`` of the group size, and every quantile is
    a value that occurs in the group.
    """
    long = _page_count_long(page_counts(ev, pages), pages)
    q = long.groupBy("page", "churn_user").agg(
        F.count("cnt").alias("n"),
        F.percentile_approx("cnt", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return q.select(
        "page", "churn_user", "n",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
    )


def feature_correlation(ft: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every pair of columns.

    Each user contributes one row per pair, which is aggregated per pair with
    a map-side partial step (a handful of moments per pair and task), so the
    work grows with users times pairs and no task sees more than its own rows.
    The pairs are generated by one lambda over constant index arrays, which
    keeps the plan small whatever the number of columns. A pair uses the users
    where both values are non-NULL; the coefficient is NULL for fewer than two
    such users or a constant column.
    """
    pairs = list(combinations(range(len(cols)), 2))
    values = F.array(*[F.col(c).cast("double") for c in cols])
    first = F.array(*[F.lit(i) for i, _ in pairs])
    second = F.array(*[F.lit(j) for _, j in pairs])

    def pair_row(k: Column) -> Column:
        x = F.get(F.col("_v"), F.get(first, k))
        y = F.get(F.col("_v"), F.get(second, k))
        return F.struct(
            k.alias("pair"), F.when(y.isNotNull(), x).alias("x"), F.when(x.isNotNull(), y).alias("y")
        )

    ids = F.sequence(F.lit(0), F.lit(len(pairs) - 1))
    long = (
        ft.select(values.alias("_v"))
        .select(F.explode(F.transform(ids, pair_row)).alias("p"))
        .select("p.*")
    )
    stats = long.groupBy("pair").agg(
        F.try_divide(F.covar_samp("x", "y"), F.stddev_samp("x") * F.stddev_samp("y")).alias("corr")
    )
    names = F.array(
        *[F.struct(F.lit(k).alias("pair"), F.lit(cols[i]).alias("col_a"), F.lit(cols[j]).alias("col_b"))
          for k, (i, j) in enumerate(pairs)]
    )
    # The pair list is fixed by the columns; it has one row per pair.
    grid = ft.sparkSession.range(1).select(F.explode(names).alias("n")).select("n.*")
    return grid.join(F.broadcast(stats), on="pair", how="left").select(
        "col_a", "col_b",
        F.when(F.isnan("corr"), F.lit(None)).otherwise(F.col("corr")).cast("double").alias("corr"),
    )


def numeric_feature_columns(ft: DataFrame, pages: list[str]) -> list[str]:
    """Numeric features in table order: the five user measures, then pages by name."""
    base = ["registered_days", "avg_length", "avg_daily_session", "avg_daily_sess_cnt", "avg_daily_sess_dur"]
    return base + [page_column(p) for p in sorted(pages)]



def daily_activity(ev: DataFrame) -> DataFrame:
    """Per UTC day: active users, users with a paid-level event, sessions, events
    and cancellation confirmations. Events without a time belong to no day.

    Three stacked aggregations (session, user-day, day), each combining
    map-side, so a heavy user or a busy day never lands whole in one task.
    """
    is_cancel = F.col("page") == F.lit(CHURN_PAGE)
    dated = ev.where(event_date("ts").isNotNull())
    sessions = dated.groupBy(event_date("ts").alias("date"), "userid", "sessionid").agg(
        F.count(F.lit(1)).alias("_events"),
        F.max((F.col("level") == F.lit("paid")).cast("int")).alias("_paid"),
        F.count_if(is_cancel).alias("_cancels"),
    )
    user_days = sessions.groupBy("date", "userid").agg(
        F.count(F.lit(1)).alias("_sessions"),
        F.sum("_events").alias("_events"),
        F.max("_paid").alias("_paid"),
        F.sum("_cancels").alias("_cancels"),
    )
    return user_days.groupBy("date").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.coalesce(F.sum("_paid"), F.lit(0)).cast("bigint").alias("paid_users"),
        F.sum("_sessions").cast("bigint").alias("sessions"),
        F.sum("_events").cast("bigint").alias("events"),
        F.sum("_cancels").cast("bigint").alias("cancellations"),
    )


def week_start(date: Column) -> Column:
    """Monday of the ISO week of a date."""
    return F.date_sub(date, (F.dayofweek(date) + 5) % 7)


def retention_cohorts(ev: DataFrame) -> DataFrame:
    """Users by sign-up week and by weeks since that week in which they were active.

    A user's sign-up is their greatest registration; users without one are
    left out. Events are first reduced to one row per user and active week;
    a window over those rows (at most one per active week of the user) gives
    the user's sign-up and marks one row per user, so a single aggregation
    yields both the active users per week and the cohort sizes.
    """
    weeks = ev.groupBy("userid", week_start(event_date("ts")).alias("week")).agg(
        F.max("registration").alias("_reg")
    )
    per_user = Window.partitionBy("userid")
    weeks = weeks.select(
        "week",
        F.max("_reg").over(per_user).alias("_user_reg"),
        (F.row_number().over(per_user.orderBy(F.col("week").asc_nulls_last())) == 1).cast("int").alias("_first"),
    ).where(F.col("_user_reg").isNotNull() & F.col("week").isNotNull())
    weeks = weeks.select(
        week_start(event_date("_user_reg")).alias("cohort_week"),
        (F.datediff("week", week_start(event_date("_user_reg"))) / 7).cast("int").alias("weeks_since"),
        "_first",
    )
    cells = weeks.groupBy("cohort_week", "weeks_since").agg(
        F.count(F.lit(1)).alias("users"), F.sum("_first").alias("_firsts")
    )
    # One row per active week offset of a cohort reaches this window.
    sizes = F.sum("_firsts").over(Window.partitionBy("cohort_week")).cast("bigint")
    return cells.select(
        "cohort_week", "weeks_since", sizes.alias("cohort_users"), "users",
    ).withColumn("retention", F.col("users") / F.col("cohort_users"))
