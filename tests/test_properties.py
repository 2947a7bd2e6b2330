"""Laws of the building blocks, checked against brute force on made-up data
that includes ties, repeated values, one hot group and NULLs."""

from __future__ import annotations

import contextlib
import io
import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from panelcraft.functions.cells import cell_number, is_numeric
from panelcraft.functions.rounding import rounded_mean_of, rounded_ratio
from panelcraft.operators.means import group_means, rounded_group_means
from panelcraft.operators.ranking import distinct_value_ranks, exact_median, with_value_ranks
from panelcraft.operators.schema import conform_schema, declared_schema


def _rows(seed: int, n: int = 4000):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        group = "hot" if rng.random() < 0.6 else f"g{rng.randint(0, 30)}"
        value = float(rng.choice([rng.randint(0, 50), rng.randint(0, 5000) / 10, 7.0]))
        rows.append((group, value if rng.random() > 0.02 else None))
    return rows


@pytest.mark.parametrize("strategy, max_rows", [("auto", 2_000_000), ("auto", 100), ("window", 0), ("bucketed", 0)])
def test_value_ranks_match_brute_force(spark, strategy, max_rows):
    rows = _rows(3)
    df = spark.createDataFrame(rows, "g string, v double")
    ranked = with_value_ranks(df, ["g"], "v", strategy=strategy, buckets=8, max_group_rows=max_rows).toPandas()
    values = {}
    for g, v in rows:
        if v is not None:
            values.setdefault(g, []).append(v)
    for record in ranked.to_dict("records"):
        v = record["v"]
        if v is None or v != v:
            continue
        group = values[record["g"]]
        assert record["_lt"] == sum(1 for x in group if x < v)
        assert record["_eq"] == sum(1 for x in group if x == v)
        assert record["_n"] == len(group)


def test_large_groups_are_ranked_without_joining_rows_back(spark):
    """One value makes up most of the hot group; no task gets all of its rows."""
    rows = [("hot", 7.0)] * 3000 + [("hot", float(i)) for i in range(1000)] + [("hot", None)] * 50 + [("small", 1.0), ("small", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    ranked = with_value_ranks(df, ["g"], "v", max_group_rows=500)
    got = {(r.g, r.v): (r._lt, r._eq, r._n) for r in ranked.collect()}
    assert ranked.count() == len(rows)
    assert got["hot", 7.0] == (7, 3001, 4000) and got["hot", 999.0] == (3999, 1, 4000)
    assert got["hot", None] == got["small", None] == (None, None, None) and got["small", 1.0] == (0, 1, 1)
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "Scan parquet" in plan


def test_ranks_without_groups(spark):
    rows = [(float(v),) for v in [5, 1, 3, 3, 9, 1]]
    df = spark.createDataFrame(rows, "v double")
    got = sorted((r.v, r._lt, r._eq) for r in distinct_value_ranks(df, [], "v", "bucketed", 4).collect())
    assert got == [(1.0, 0, 2), (3.0, 2, 2), (5.0, 4, 1), (9.0, 5, 1)]


def test_exact_median_matches_brute_force(spark):
    rows = _rows(5, 3000)
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    for g in got:
        values = sorted(v for gg, v in rows if gg == g and v is not None)
        k = len(values)
        expected = (values[(k - 1) // 2] + values[k // 2]) / 2
        assert got[g] == pytest.approx(expected)


def test_rounded_mean_is_exact(spark):
    rng = random.Random(11)
    groups = []
    for _ in range(300):
        count = rng.randint(1, 9)
        values = [Decimal(rng.randint(-100000, 100000)) / Decimal(100) for _ in range(count)]
        groups.append(values)
    groups.append([Decimal("75.25")])
    groups.append([Decimal("-2.25")])
    groups.append([Decimal("20.04"), Decimal("19.96")])
    rows = [(i, str(v)) for i, vs in enumerate(groups) for v in vs]
    df = spark.createDataFrame(rows, "g int, v string").withColumn("d", F.col("v").cast("decimal(38,10)"))
    sums = df.groupBy("g").agg(F.sum("d").alias("s"), F.count(F.lit(1)).alias("n"))
    got = {r.g: r.m for r in sums.select("g", rounded_mean_of("s", "n", 1).alias("m")).collect()}
    for i, vs in enumerate(groups):
        mean = sum(vs) / len(vs)
        magnitude = abs(mean).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
        expected = float(magnitude if mean >= 0 else -magnitude)
        assert got[i] == expected, (vs, got[i], expected)


def test_rounded_ratio_is_exact(spark):
    pairs = [(m, d) for d in range(1, 60) for m in range(0, d + 1)]
    df = spark.createDataFrame(pairs, "m long, d long")
    got = df.select("m", "d", rounded_ratio("m", "d", 100, 1).alias("r")).collect()
    for r in got:
        exact = (Decimal(100) * r.m / r.d).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
        assert r.r == float(exact)


# Made-up cell spellings, the kinds found in hand-typed sheets.
CELLS = {
    " 42 ": 42.0, "+7": 7.0, ".5": 0.5, "3.": 3.0, "1e3": 1000.0, "00017": 17.0, "-0": 0.0, "1E-2": 0.01,
    "..": None, "": None, "NaN": None, "nan": None, "inf": None, "-Infinity": None, "1,234": None,
    "1 000": None, "5%": None, "<0.1": None, "12.5*": None, "1.5 to 2.5": None, "1e400": None,
    "0x10": None, "1d": None, None: None,
}


def test_numeric_cells(spark):
    df = spark.createDataFrame([(k,) for k in CELLS], "v string")
    got = {r.v: (r.ok, r.x) for r in df.select("v", is_numeric("v").alias("ok"), cell_number("v").alias("x")).collect()}
    for text, number in CELLS.items():
        ok, x = got[text]
        assert ok == (number is not None), text
        assert x == number, text
    negative_zero = df.where(F.col("v") == "-0").select(cell_number("v").alias("x")).first().x
    assert str(negative_zero) == "0.0"


def test_conform_is_idempotent(spark):
    df = spark.createDataFrame([("A", "1995", " 4.5 ", "extra")], "country_code string, year string, value string, junk string")
    once = conform_schema(df, declared_schema("country_year"))
    twice = conform_schema(once, declared_schema("country_year"))
    assert once.schema == twice.schema == declared_schema("country_year")
    assert once.collect() == twice.collect()
    assert once.first().value == 4.5 and once.first().year == 1995 and once.first().value_percentile is None


def test_broadcast_needs_both_bounds(spark):
    from panelcraft.session import broadcast_if_small, estimated_size

    df = spark.createDataFrame([("k", "x" * 1000)] * 10, "k string, text string")
    rows, size = estimated_size(df)
    assert rows == 10 and size >= 10 * 1001
    def hinted(frame):
        buffer = io.StringIO()
        with contextlib.redirect_stdout(buffer):
            frame.join(df.select("k"), "k").explain()
        return "BroadcastHashJoin" in buffer.getvalue() and "BuildLeft" in buffer.getvalue()

    assert hinted(broadcast_if_small(df))
    assert not hinted(broadcast_if_small(df, max_bytes=1000))
    assert not hinted(broadcast_if_small(df, max_rows=5))


def test_recommended_settings_scale_with_input():
    from panelcraft.session import recommended_settings

    small = recommended_settings(10 * 1024**3)
    large = recommended_settings(100 * 1024**4)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_means_cover_the_whole_range_of_doubles(spark):
    # Made-up cells, far outside and inside the range of ordinary decimals.
    groups = {
        "huge": ["1e29", "3e29"],
        "overflow": ["9e27"] * 2,
        "largest": ["1.5e308"] * 4,
        "tiny": ["1e-12", "3e-12"],
        "denormal": ["4e-320"],
        "cancel": ["1e29", "-1e29", "3"],
        "below half": ["0.0499999999999"],
        "half": ["1.00000000001", "1.09999999999"],
        "plain": ["-2.25", "-2.25"],
    }
    rows = spark.createDataFrame([(g, float(c), c) for g, cells in groups.items() for c in cells], "g string, value double, cell string")
    exact = F.col("cell").try_cast("decimal(28,10)")
    for given in (None, exact):
        means = {r.g: r for r in group_means(rows, ["g"], given).collect()}
        assert means.keys() == groups.keys()
        for g, cells in groups.items():
            assert means[g].mean_value == pytest.approx(float(sum(map(Fraction, cells)) / len(cells)), rel=1e-15, abs=0), g
            assert means[g].n_values == len(cells)
        rounded = {r.g: r.value for r in rounded_group_means(rows, ["g"], given).collect()}
        assert rounded["huge"] == 2e29 and rounded["tiny"] == 0.0 and rounded["cancel"] == 1.0
        assert (rounded["below half"], rounded["half"], rounded["plain"]) == (0.0, 1.1, -2.3)
