"""How the published map depends on what was delivered: its changes from
release to release, and what withdrawing a source file would do to it.

Both jobs parse the sheet once, into exact sums per delivery.  Sums of
deliveries are then added or taken away; no map is computed from the sheet again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.operators.means import add_sums, exact_sums, rounded_means_of_sums
from panelcraft.operators.ranking import directional_percentile, join_on
from panelcraft.plans.panel import MAP_KEYS, PANEL_LONG_CTE, ROUNDED_MEAN_SQL, SCORE_SQL, country_numbers
from panelcraft.session import broadcast_if_small, reliable_checkpoint


def map_release_changes(wide: DataFrame, entities: DataFrame, series: DataFrame, polarity: DataFrame) -> DataFrame:
    """Every row of the map that is new or differs from the release before.

    A line's release is its source file up to the first ``/``; releases follow
    each other in text order, and each one's map covers all lines so far.  A
    score may change without a new number for its country, as others move.
    """
    keys = list(MAP_KEYS)
    numbers = country_numbers(wide, entities, series).withColumn("release", F.substring_index("source_file", "/", 1))
    sums = reliable_checkpoint(exact_sums(numbers, [*keys, "release"], F.col("value_exact")))

    # One row per release, so numbering them in one task is cheap.
    everything = Window.partitionBy(F.lit(0))
    releases = sums.select("release").distinct().select(
        "release", F.row_number().over(everything.orderBy("release")).alias("at"), F.count(F.lit(1)).over(everything).alias("last")
    )
    releases = reliable_checkpoint(releases)

    # Sums so far hold until the release that brings the group's next numbers.
    steps = Window.partitionBy(*keys, "_band").orderBy("at")
    so_far = steps.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grown = join_on(sums, broadcast_if_small(releases), ["release"]).select(
        *keys,
        "_band",
        *[F.sum(c).over(so_far).alias(c) for c in ("_plain", "_scaled", "_n")],
        F.min("_min").over(so_far).alias("_min"),
        F.max("_max").over(so_far).alias("_max"),
        F.sequence(F.col("at").cast("long"), F.coalesce(F.lead("at").over(steps) - 1, "last")).alias("during"),
    )
    means = rounded_means_of_sums(grown.withColumn("at", F.explode("during")), [*keys, "at"])
    scored = directional_percentile(reliable_checkpoint(means), polarity, ["at", "series_name"])

    # Once in the map a row stays, so the row before is that of the release before.
    history = Window.partitionBy(*keys).orderBy("at")
    compared = scored.select(
        "*", F.lag("value").over(history).alias("prev_value"), F.lag("value_percentile").over(history).alias("prev_percentile")
    )
    same = F.col("value").eqNullSafe(F.col("prev_value")) & F.col("value_percentile").eqNullSafe(F.col("prev_percentile"))
    return join_on(compared.where(~same), broadcast_if_small(releases), ["at"]).select(
        "release", "country_name", "series_name", "value", "value_percentile", "prev_value", "prev_percentile"
    )


def file_withdrawal_impact(wide: DataFrame, entities: DataFrame, series: DataFrame) -> DataFrame:
    """Per source file, how many map rows it feeds, and how many of them would
    vanish or get another value if only this file were withdrawn.

    A file's sums are taken away from the totals of the rows that it feeds, so
    the work grows with these rows and not with files times rows.
    """
    keys = list(MAP_KEYS)
    by_file = [*keys, "source_file"]
    sums = reliable_checkpoint(exact_sums(country_numbers(wide, entities, series), by_file, F.col("value_exact")))
    totals = reliable_checkpoint(add_sums(sums, keys))
    fed = sums.select(*by_file).distinct()

    withdrawn = [(-F.col(c)).alias(c) if c in ("_plain", "_scaled", "_n") else F.col(c) for c in sums.columns]
    left = add_sums(join_on(fed, totals, keys).unionByName(sums.select(*withdrawn)), by_file).where("_n > 0")
    remaining = rounded_means_of_sums(left, by_file).withColumnRenamed("value", "without")

    compared = join_on(join_on(fed, rounded_means_of_sums(totals, keys), keys), remaining, by_file, "left")
    impact = compared.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_fed"),
        F.count_if(F.col("without").isNull()).alias("rows_lost"),
        F.count_if(F.col("without") != F.col("value")).alias("rows_changed"),
    )
    lines = wide.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
    return join_on(lines, impact, ["source_file"], "left").fillna(0, ["rows_fed", "rows_lost", "rows_changed"])


# ---------------------------------------------------------------------------
# Check SQL (DuckDB dialect): each map is computed anew from the lines it covers.

MAP_RELEASE_CHANGES_SQL = "WITH " + PANEL_LONG_CTE + """,
numbers AS (SELECT *, split_part(source_file, '/', 1) AS own FROM num WHERE NOT is_aggregate),
releases AS (
  SELECT release, lag(release) OVER (ORDER BY release) AS before
  FROM (SELECT DISTINCT split_part(source_file, '/', 1) AS release FROM indicator_wide)),
sums AS (
  SELECT r.release, r.before, n.series_name, n.country_name, sum(n.value_exact) AS s, count(*) AS n
  FROM releases r JOIN numbers n ON n.own <= r.release GROUP BY ALL),
means AS (SELECT release, before, series_name, country_name, """ + ROUNDED_MEAN_SQL.format(s="s", n="n") + """ AS value FROM sums),
ranked AS (
  SELECT m.*, rank() OVER (PARTITION BY m.release, m.series_name ORDER BY m.value) - 1 AS lt,
         count(*) OVER (PARTITION BY m.release, m.series_name) AS cnt, coalesce(p.bad, false) AS bad
  FROM means m LEFT JOIN polarity p ON m.series_name = p.series_name),
maps AS (SELECT release, before, country_name, series_name, value, """ + SCORE_SQL + """ AS value_percentile FROM ranked)
SELECT m.release, m.country_name, m.series_name, m.value, m.value_percentile,
       p.value AS prev_value, p.value_percentile AS prev_percentile
FROM maps m LEFT JOIN maps p
  ON p.release = m.before AND p.country_name = m.country_name AND p.series_name = m.series_name
WHERE p.value IS DISTINCT FROM m.value OR p.value_percentile IS DISTINCT FROM m.value_percentile"""

FILE_WITHDRAWAL_IMPACT_SQL = "WITH " + PANEL_LONG_CTE + """,
numbers AS (SELECT * FROM num WHERE NOT is_aggregate),
files AS (SELECT source_file, count(*) AS lines FROM indicator_wide GROUP BY source_file),
fed AS (SELECT DISTINCT source_file, series_name, country_name FROM numbers),
whole AS (
  SELECT series_name, country_name, """ + ROUNDED_MEAN_SQL.format(s="sum(value_exact)", n="count(*)") + """ AS value
  FROM numbers GROUP BY series_name, country_name),
remaining AS (
  SELECT f.source_file, n.series_name, n.country_name, """ + ROUNDED_MEAN_SQL.format(s="sum(value_exact)", n="count(*)") + """ AS value
  FROM files f JOIN numbers n ON n.source_file <> f.source_file
  GROUP BY f.source_file, n.series_name, n.country_name)
SELECT f.source_file, f.lines, count(d.series_name) AS rows_fed,
       count(d.series_name) FILTER (r.value IS NULL) AS rows_lost,
       count(d.series_name) FILTER (r.value <> w.value) AS rows_changed
FROM files f
LEFT JOIN fed d ON d.source_file = f.source_file
LEFT JOIN whole w ON w.series_name = d.series_name AND w.country_name = d.country_name
LEFT JOIN remaining r ON r.source_file = f.source_file AND r.series_name = d.series_name AND r.country_name = d.country_name
GROUP BY f.source_file, f.lines"""
