"""Components of groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from panelcraft.llm import crowds


def near_numbers(items):
    """Made-up likeness: numbers at most 2 apart."""
    numbers = np.array([int(x) for x in items.to_pylist()])
    return lambda one, others: np.abs(numbers[others] - numbers[one]) <= 2


def expected(groups, numbers):
    root = {n: n for n in numbers}
    for _ in numbers:
        for members in groups:
            for a in members:
                for b in members:
                    if abs(numbers[a] - numbers[b]) <= 2:
                        root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("block", [5, 1000])
def test_components_equal_a_comparison_of_all_pairs(spark, block):
    draw = random.Random(9)
    numbers = {n: draw.choice([draw.randint(0, 60), draw.randint(0, 2000)]) for n in range(150)}
    groups = [draw.sample(sorted(numbers), k) for k in (1, 2, 3, 30, 90)]
    members = spark.createDataFrame([(g, n) for g, nodes in enumerate(groups) for n in nodes], "group long, node long")
    items = spark.createDataFrame([(n, str(x)) for n, x in numbers.items()], "node long, item string")
    found = dict(crowds.connect(crowds.sharing(members), items, near_numbers, block).collect())
    assert {n: found.get(n, n) for n in numbers} == expected(groups, numbers)
    assert crowds.connect(crowds.sharing(members.limit(0)), items, near_numbers, block).count() == 0


def test_members_that_stay_apart_are_not_compared_again_in_every_block(spark):
    compared = spark.sparkContext.accumulator(0)

    def near(items):
        close = near_numbers(items)

        def counted(one, others):
            compared.add(len(others))
            return close(one, others)

        return counted

    count = 200
    members = spark.range(count).selectExpr("0L as group", "id as node")
    items = spark.range(count).selectExpr("id as node", "string(if(id < 20, id, 10 * id)) as item")
    found = dict(crowds.connect(crowds.sharing(members), items, near, 10).collect())
    assert found == {n: 0 for n in range(20)}
    assert compared.value < 2 * count * count
