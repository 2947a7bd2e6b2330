"""Models trained on the panel: imputing missing cells and forecasting the
next year.  Both are fitted with Spark aggregates and joins, iterated where
needed, so training scales with the panel like any other job."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.operators.ranking import join_on
from panelcraft.session import broadcast_if_small, reliable_checkpoint, store

PAIR = ["country_code", "series_code"]


def _changes(cells: DataFrame) -> DataFrame:
    """Consecutive-year changes per entity and series, with the change before."""
    w = Window.partitionBy(*PAIR).orderBy("year")
    steps = cells.select(
        *PAIR,
        "year",
        "value",
        (F.col("value") - F.lag("value").over(w)).alias("delta"),
        (F.col("year") - F.lag("year").over(w)).alias("gap"),
    )
    w2 = Window.partitionBy(*PAIR).orderBy("year")
    return steps.withColumn("prev_delta", F.lag("delta").over(w2)).withColumn("prev_gap", F.lag("gap").over(w2))


def fit_trend_persistence(cells: DataFrame) -> DataFrame:
    """Per series, the least-squares coefficient ``phi`` of this year's change
    on last year's change, pooled over all entities (consecutive years only),
    clipped to [0, 1]: 0 means changes do not persist, 1 a steady trend."""
    steps = _changes(cells).where((F.col("gap") == 1) & (F.col("prev_gap") == 1))
    fitted = steps.groupBy("series_code").agg(
        F.sum(F.col("delta") * F.col("prev_delta")).alias("_sxy"),
        F.sum(F.col("prev_delta") * F.col("prev_delta")).alias("_sxx"),
        F.count(F.lit(1)).alias("pairs"),
    )
    phi = F.when(F.col("_sxx") > 0, F.col("_sxy") / F.col("_sxx")).otherwise(F.lit(0.0))
    return fitted.select("series_code", F.greatest(F.lit(0.0), F.least(F.lit(1.0), phi)).alias("phi"), "pairs")


def forecast_next_year(cells: DataFrame, target_year: int, train_until: int | None = None) -> DataFrame:
    """Forecast every entity and series for ``target_year``.

    The forecast continues the last observed change, damped by the series'
    persistence: ``last + delta * (phi + phi^2 + ... + phi^h)`` with ``h`` the
    years from the last observation to the target.  With a single observation
    it is the last value.  ``train_until`` hides later years (for back-tests).
    """
    if train_until is not None:
        cells = cells.where(F.col("year") <= train_until)
    cells = cells.where(F.col("year") < target_year)
    # One row per series, stored so that its size check does not fit it again.
    persistence = reliable_checkpoint(fit_trend_persistence(cells))
    steps = _changes(cells)
    last = steps.groupBy(*PAIR).agg(F.max(F.struct("year", "value", "delta", "gap")).alias("_l"))
    last = last.select(
        *PAIR,
        F.col("_l.year").alias("last_year"),
        F.col("_l.value").alias("last_value"),
        (F.col("_l.delta") / F.col("_l.gap")).alias("_slope"),
    )
    joined = join_on(last, broadcast_if_small(persistence), ["series_code"], "left")
    phi = F.coalesce(F.col("phi"), F.lit(0.0))
    h = F.lit(target_year) - F.col("last_year")
    damped = F.when(phi >= 1.0, h.cast("double")).otherwise(phi * (1 - F.pow(phi, h)) / (1 - phi))
    forecast = F.col("last_value") + F.coalesce(F.col("_slope"), F.lit(0.0)) * damped
    return joined.select(
        *PAIR,
        F.lit(target_year).alias("year"),
        forecast.alias("value"),
        "last_year",
        "last_value",
        phi.alias("persistence"),
    )


def forecast_backtest(cells: DataFrame, holdout_year: int) -> DataFrame:
    """Mean absolute error of the forecast and of the last-value forecast on
    ``holdout_year``, trained on the years before it."""
    predicted = forecast_next_year(cells, holdout_year)
    actual = cells.where(F.col("year") == holdout_year).select(*PAIR, F.col("value").alias("actual"))
    scored = join_on(predicted, actual, PAIR)
    return scored.agg(
        F.avg(F.abs(F.col("value") - F.col("actual"))).alias("model_mae"),
        F.avg(F.abs(F.col("last_value") - F.col("actual"))).alias("last_value_mae"),
        F.count(F.lit(1)).alias("cells"),
    )


def entity_peer_groups(entities: DataFrame) -> DataFrame:
    """One peer group per entity code: its region (the smallest listed one if
    the sheet disagrees), or ``(none)``."""
    return entities.groupBy("country_code").agg(F.coalesce(F.min("region"), F.lit("(none)")).alias("peer"))


def impute_missing_values(
    cells: DataFrame,
    entities: DataFrame,
    first_year: int,
    last_year: int,
    max_iter: int = 25,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Estimates for the missing years of every entity and series with data.

    Each series is modelled as ``value(e, y) = level(e) + shift(peer(e), y)``:
    an entity's own level from its history plus the year profile of its peer
    group (entities of the same region).  The two parts are fitted on the
    observed cells by alternating means, repeated until the largest change
    falls below ``tolerance`` times the data's scale.  A year in which no peer has
    data falls back to the entity's level.

    Each entity's history of a series is stored as one row, no longer than the
    panel has years.  A fit reads these rows and moves only the year profiles,
    of which there is one per series and peer group.
    """
    peers = broadcast_if_small(entity_peer_groups(entities))
    histories = cells.groupBy(*PAIR).agg(F.collect_list(F.struct("year", "value")).alias("_cells"))
    histories = join_on(histories, peers, ["country_code"], "left").withColumn("peer", F.coalesce("peer", F.lit("(none)")))
    histories = store(histories, "histories")
    observed = histories.select(F.inline("_cells"))
    scale = observed.agg(F.avg(F.abs("value"))).first()[0] or 1.0

    def with_level(rows: DataFrame, profiles: DataFrame | None, name: str) -> DataFrame:
        """The rows' levels under the year profiles, as ``name`` and ``name_shifts``."""
        if profiles is None:
            rows = rows.withColumn(f"{name}_shifts", F.lit(None).cast("map<int,double>"))
        else:
            rows = join_on(rows, broadcast_if_small(profiles.withColumnRenamed("_shifts", f"{name}_shifts")), ["series_code", "peer"])
        shift_of = lambda cell: F.coalesce(F.col(f"{name}_shifts")[cell["year"]], F.lit(0.0))
        total = F.aggregate("_cells", F.lit(0.0), lambda total, cell: total + (cell["value"] - shift_of(cell)))
        return rows.withColumn(name, total / F.size("_cells"))

    def profiles_of(levels: DataFrame) -> DataFrame:
        rows = levels.select("series_code", "peer", "level", F.inline("_cells"))
        shifts = rows.groupBy("series_code", "peer", "year").agg(F.avg(F.col("value") - F.col("level")).alias("shift"))
        by_year = F.map_from_entries(F.collect_list(F.struct("year", "shift")))
        return reliable_checkpoint(shifts.groupBy("series_code", "peer").agg(by_year.alias("_shifts")))

    iterations, profiles = 0, None
    for iterations in range(1, max_iter + 1):
        levels = with_level(histories, profiles, "level")
        profiles = profiles_of(levels)
        change = with_level(levels, profiles, "_new").agg(F.max(F.abs(F.col("level") - F.col("_new")))).first()[0] or 0.0
        # The shifts are a function of the levels, so settled levels mean
        # settled estimates.
        if change <= tolerance * scale:
            break
    levels = with_level(histories, profiles, "level").drop("level_shifts")
    fitted = join_on(levels, broadcast_if_small(profiles_of(levels)), ["series_code", "peer"])
    years = F.sequence(F.lit(first_year), F.lit(last_year))
    missing = fitted.withColumn("year", F.explode(F.array_except(years, F.transform("_cells", lambda cell: cell["year"]))))
    shift = F.col("_shifts")[F.col("year")]
    return missing.select(
        *PAIR,
        "year",
        (F.col("level") + F.coalesce(shift, F.lit(0.0))).alias("value"),
        shift.isNotNull().alias("from_peers"),
        F.lit(iterations).alias("iterations"),
    )
