"""Ranks, percentile scores and exact medians that stay parallel under skew.

A percent rank needs, for every value, the number of smaller values in its
group.  A plain ``Window.partitionBy(group).orderBy(value)`` sends a whole group
to one task, which fails when one group holds a large share of the rows.  The
bucketed strategy here instead

1. stores the rows once, compressed, as all later steps read them;
2. cuts every group that is too large for one task into ranges of values, at
   values drawn from a small sample of it;
3. sorts each range on its own and adds the number of rows in the ranges before
   it, from a tiny table of range sizes.

The rows are shuffled once and never joined back.  A value at which a group is
cut is a range of its own: all its rows have the same rank, so that they need no
sort and a value that repeats very often is dealt over many tasks.  The sample
decides how evenly the rows are dealt, never their ranks, and anything that Spark
can order can be ranked, text included.  The ``window`` strategy is the plain formulation over distinct
values.  The default, ``auto``, first measures the largest group: when every
group fits one task (``MAX_GROUP_ROWS``) it sorts each group once, otherwise
it takes the bucketed path.  All strategies give identical results.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.functions.rounding import rounded_ratio
from panelcraft.operators.enrich import flag_polarity
from panelcraft.session import broadcast_if_small, reliable_checkpoint, store

# Largest group the adaptive strategy sorts in a single task; bigger groups
# are ranked by value ranges instead.
MAX_GROUP_ROWS = 2_000_000

# Rows drawn for each range of values that a large group is cut into.
SAMPLED_PER_RANGE = 100


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` (at least one) where NULL matches NULL; keeps
    ``left``'s key columns."""
    keys = list(keys)
    renamed = right.select(
        *[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns]
    )
    condition = reduce(
        lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    )
    return left.join(renamed, condition, how).drop(*[f"_r_{k}" for k in keys])


def distinct_value_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    strategy: str = "bucketed",
    buckets: int | None = None,
) -> DataFrame:
    """One row per distinct ``(group, value)``: ``_lt`` rows of the group with a
    smaller value, ``_eq`` rows with this value, ``_n`` rows in the group.

    ``auto`` picks ``window`` when the largest group fits one task and
    ``bucketed`` otherwise.  NULL values are ignored.  An empty ``group_cols``
    ranks the whole frame.  ``buckets`` fixes the number of value ranges,
    which is otherwise that of the session's shuffle partitions.
    """
    group = list(group_cols)
    if not group:
        ranked = distinct_value_ranks(
            df.withColumn("_all", F.lit(0)), ["_all"], value_col, strategy, buckets
        )
        return ranked.drop("_all")
    rows = df.select(*group, value_col).where(F.col(value_col).isNotNull())
    if strategy == "auto":
        strategy = "window" if largest_group(rows, group) <= MAX_GROUP_ROWS else "bucketed"
    if strategy == "window":
        dv = rows.groupBy(*group, value_col).agg(F.count(F.lit(1)).alias("_eq"))
        whole = Window.partitionBy(*group)
        before = whole.orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
        return dv.select(
            *group,
            value_col,
            F.coalesce(F.sum("_eq").over(before), F.lit(0)).cast("long").alias("_lt"),
            F.col("_eq"),
            F.sum("_eq").over(whole).cast("long").alias("_n"),
        )
    if strategy != "bucketed":
        raise ValueError(f"unknown rank strategy {strategy!r}")

    counts = rows.groupBy(*group, value_col).agg(F.count(F.lit(1)).alias("_eq"))
    keys = [*group, value_col]
    ranged = counts.repartitionByRange(buckets, *keys) if buckets else counts.repartitionByRange(*keys)
    # Ranges are drawn from a sample, so they are stored before they are used twice.
    ranged = store(ranged.withColumn("_bucket", F.spark_partition_id()), "value-counts")
    local = Window.partitionBy("_bucket", *group).orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    per_group = Window.partitionBy(*group)
    earlier = per_group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each bucket that a group reaches into.
    totals = ranged.groupBy(*group, "_bucket").agg(F.sum("_eq").alias("_in_bucket"))
    offsets = totals.select(
        *group,
        "_bucket",
        F.coalesce(F.sum("_in_bucket").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_in_bucket").over(per_group).alias("_n"),
    )
    ranked = join_on(ranged.withColumn("_lt_local", F.coalesce(F.sum("_eq").over(local), F.lit(0))), offsets, [*group, "_bucket"])
    return ranked.select(*keys, (F.col("_offset") + F.col("_lt_local")).cast("long").alias("_lt"), "_eq", F.col("_n").cast("long").alias("_n"))


def largest_group(df: DataFrame, group_cols: Sequence[str]) -> int:
    """Row count of the largest group (one small aggregate job)."""
    group = list(group_cols)
    if not group:
        return df.count()
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows"))
    top = sizes.agg(F.max("_rows")).first()[0]
    return int(top or 0)


def _row_window_ranks(df: DataFrame, group: list[str], value_col: str) -> DataFrame:
    """Ranks from one sort of each group: a single shuffle, no join back.

    All three counts share one window specification, so Spark evaluates them
    in a single Window operator over one sort.  NULL values sort last and get
    no ranks.
    """
    keyed = df.withColumn("_all", F.lit(0)) if not group else df
    spec = Window.partitionBy(*(group or ["_all"])).orderBy(F.col(value_col).asc_nulls_last())
    present = F.col(value_col).isNotNull()
    ranked = keyed.select(
        "*",
        F.when(present, F.rank().over(spec) - 1).cast("long").alias("_lt"),
        F.when(present, F.count(F.lit(1)).over(spec.rangeBetween(0, 0))).cast("long").alias("_eq"),
        F.when(
            present, F.count(F.col(value_col)).over(spec.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        ).cast("long").alias("_n"),
    )
    return ranked.drop("_all") if not group else ranked


def _value_cuts(rows: DataFrame, group: list[str], value_col: str, ranges: int | None, max_group_rows: int) -> DataFrame:
    """``_cuts`` for each group of more than ``max_group_rows`` values: the
    ascending values at which it is cut into ranges of about that many rows."""
    values = rows.select(*group, value_col).where(F.col(value_col).isNotNull())
    sizes = values.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > max_group_rows)
    share = min(1.0, SAMPLED_PER_RANGE / max(1, max_group_rows))
    drawn = join_on(values.sample(share, seed=1), F.broadcast(sizes), group)
    range_rows = F.greatest(F.lit(1), F.col("_n") / ranges) if ranges else F.lit(max(1, max_group_rows))
    place = F.floor(F.row_number().over(Window.partitionBy(*group).orderBy(value_col)) / F.lit(share) / range_rows)
    cuts = drawn.withColumn("_place", place).groupBy(*group, "_place").agg(F.min(value_col).alias("_cut"))
    return reliable_checkpoint(cuts.groupBy(*group).agg(F.array_sort(F.collect_set("_cut")).alias("_cuts")))


def _range_ranks(df: DataFrame, group: list[str], value_col: str, ranges: int | None, max_group_rows: int) -> DataFrame:
    """Ranks from one sort of each range of values, see the module's text."""
    columns, value = df.columns, F.col(value_col)
    rows = store(df, "ranked-rows")
    cuts = F.broadcast(_value_cuts(rows, group, value_col, ranges, max_group_rows))
    # Even ranges lie between two cuts, odd ones are the cuts themselves; NULL
    # values of a cut group get -1 and groups that are not cut no range.
    is_cut = F.exists("_cuts", lambda cut: cut == value)
    number = 2 * F.size(F.filter("_cuts", lambda cut: cut < value)) + is_cut.cast("int")
    ranged = join_on(rows, cuts, group, "left").select(
        *columns, F.when(F.col("_cuts").isNotNull(), F.when(value.isNull(), -1).otherwise(number)).alias("_range")
    )
    totals = ranged.where(F.col("_range") >= 0).groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_in_range"))
    per_group = Window.partitionBy(*group)
    earlier = per_group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = reliable_checkpoint(
        totals.select(
            *group,
            "_range",
            "_in_range",
            F.coalesce(F.sum("_in_range").over(earlier), F.lit(0)).alias("_before"),
            F.sum("_in_range").over(per_group).alias("_in_group"),
        )
    )
    # Rows of one value, or of none, may be sorted anywhere.
    tied = F.col("_range") % 2 != 0
    dealt = ranged.withColumn("_part", F.when(tied, F.spark_partition_id()))
    ranked = join_on(_row_window_ranks(dealt, [*group, "_range", "_part"], value_col), F.broadcast(offsets), [*group, "_range"], "left")
    return ranked.select(
        *columns,
        (F.col("_lt") + F.coalesce("_before", F.lit(0))).alias("_lt"),
        F.when(tied, F.col("_in_range")).otherwise(F.col("_eq")).alias("_eq"),
        F.coalesce("_in_group", "_n").alias("_n"),
    )


def with_value_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    strategy: str = "auto",
    buckets: int | None = None,
    max_group_rows: int = MAX_GROUP_ROWS,
    group_size_bound: int | None = None,
) -> DataFrame:
    """``df`` with ``_lt``, ``_eq`` and ``_n`` attached to every row.

    ``auto`` first counts the rows of the largest group, unless
    ``group_size_bound`` gives an upper bound.  When every group fits in one task (``max_group_rows``) each group is sorted once by a
    window; otherwise the bucketed strategy sorts ranges of values, ``buckets``
    of them in each large group if given.  With ``window`` the rows are stored
    once and joined back to their distinct value's counts.
    """
    group = list(group_cols)
    if strategy == "auto":
        largest = largest_group(df, group) if group_size_bound is None else group_size_bound
        if largest <= max_group_rows:
            return _row_window_ranks(df, group, value_col)
        strategy = "bucketed"
    if not group:
        ranked = with_value_ranks(df.withColumn("_all", F.lit(0)), ["_all"], value_col, strategy, buckets, max_group_rows)
        return ranked.drop("_all")
    if strategy == "bucketed":
        return _range_ranks(df, group, value_col, buckets, max_group_rows)
    df = reliable_checkpoint(df)
    return join_on(df, distinct_value_ranks(df, group, value_col, strategy), [*group, value_col], "left")


def percent_rank_of(lt: Column | str = "_lt", n: Column | str = "_n") -> Column:
    """``lt / (n - 1)``, and 0 for a one-row group."""
    lt = F.col(lt) if isinstance(lt, str) else lt
    n = F.col(n) if isinstance(n, str) else n
    return F.when(n > 1, lt / (n - 1)).otherwise(F.lit(0.0))


def percent_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str = "value",
    out_col: str = "pct_rank",
    strategy: str = "auto",
    group_size_bound: int | None = None,
) -> DataFrame:
    """Ascending percent rank within each group: ties share the lowest rank,
    no tie-breaker, 0 for a single-row group."""
    ranked = with_value_ranks(df, group_cols, value_col, strategy, group_size_bound=group_size_bound)
    return ranked.withColumn(out_col, percent_rank_of()).drop("_lt", "_eq", "_n")


def directional_score_of(flag: Column | str = "high_value_is_bad") -> Column:
    """100 q rounded half away from zero to one decimal, exactly, where q is the
    percent rank, or one minus it when the flag is set."""
    flag = F.col(flag) if isinstance(flag, str) else flag
    lt, n = F.col("_lt"), F.col("_n")
    favourable = F.when(flag, n - 1 - lt).otherwise(lt)
    single = F.when(flag, F.lit(100.0)).otherwise(F.lit(0.0))
    return F.when(n > 1, rounded_ratio(favourable, n - 1, 100, 1)).otherwise(single)


def directional_percentile(
    df: DataFrame,
    polarity: DataFrame,
    group_cols: Sequence[str],
    value_col: str = "value",
    out_col: str = "value_percentile",
    name_col: str = "series_name",
    strategy: str = "auto",
    group_size_bound: int | None = None,
) -> DataFrame:
    """Add the direction-aware 0-100 score of ``value_col`` within each group.

    A series whose name the polarity table lists as high-is-bad scores
    ``1 - percent rank`` (not a descending sort, so ties keep equal scores).
    """
    ranked = with_value_ranks(df, group_cols, value_col, strategy, group_size_bound=group_size_bound)
    flagged = flag_polarity(ranked, polarity, name_col)
    return flagged.withColumn(out_col, directional_score_of()).drop("_lt", "_eq", "_n", "high_value_is_bad")


def exact_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    out_col: str = "median",
    strategy: str = "auto",
) -> DataFrame:
    """Exact median per group (mean of the two middle values for an even
    count), from distinct-value ranks, so no group is ever collected whole."""
    group = list(group_cols)
    dv = distinct_value_ranks(df, group, value_col, strategy)
    lo = F.floor((F.col("_n") - 1) / 2)
    hi = F.ceil((F.col("_n") - 1) / 2)
    first, last = F.col("_lt"), F.col("_lt") + F.col("_eq") - 1
    covers_lo = (first <= lo) & (lo <= last)
    covers_hi = (first <= hi) & (hi <= last)
    medians = dv.groupBy(*group).agg(
        F.max(F.when(covers_lo, F.col(value_col))).alias("_lo"),
        F.max(F.when(covers_hi, F.col(value_col))).alias("_hi"),
    )
    return medians.select(*group, ((F.col("_lo") + F.col("_hi")) / 2).alias(out_col))


def approx_percent_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str = "value",
    out_col: str = "pct_rank",
    grid: int = 1000,
    accuracy: int = 100_000,
) -> DataFrame:
    """Percent rank estimated from a per-group quantile sketch, with no sort.

    Each group keeps ``grid + 1`` quantiles from ``percentile_approx``; a
    value's rank is read off the number of quantiles below it.  The estimate
    is monotone in the value, equal values get equal ranks, and it stays within
    about ``1 / grid`` of the exact percent rank plus the sketch's rank error.
    """
    group = list(group_cols)
    fractions = [i / grid for i in range(grid + 1)]
    sketch = df.groupBy(*group).agg(
        F.percentile_approx(value_col, fractions, accuracy).alias("_q"),
        F.count(F.col(value_col)).alias("_n"),
    )
    joined = join_on(df, broadcast_if_small(sketch), group, "left")
    value = F.col(value_col)
    below = F.size(F.filter("_q", lambda q: q < value))
    lt_estimate = F.when(below > 0, (below - 1) * F.col("_n") / F.lit(float(grid))).otherwise(F.lit(0.0))
    estimate = F.when(F.col("_n") > 1, F.least(lt_estimate / (F.col("_n") - 1), F.lit(1.0))).otherwise(F.lit(0.0))
    return joined.withColumn(out_col, estimate).drop("_q", "_n")
