"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from panelcraft.llm import spelling


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(counts, ratio):
    forms, out = {}, []
    for word, n in counts.items():
        near = sorted((-counts[x], x) for x in counts if one_apart(word, x))
        forms[word] = near[0][1] if near and -near[0][0] >= ratio * n else None
        out.append([word, forms[word], None, n, len(near), counts.get(forms[word])])
    for row in out:
        row[2] = row[0]
        while forms[row[2]]:
            row[2] = forms[row[2]]
    return sorted(tuple(row) for row in out)


@pytest.fixture(params=["one range", "many ranges"])
def ranges(spark, request):
    """Small tables lie in one range unless Spark leaves its partitions alone."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, str(request.param == "one range").lower())
    yield
    spark.conf.unset(name)


def test_equal_beginnings_and_only_they_share_a_node(spark, ranges):
    draw = random.Random(2)
    words = {"".join(draw.choices("abé", k=draw.randint(1, 7))) for _ in range(400)} | {"aaaaaaaaaaaa" + "b" * k for k in range(40)}
    rows = spelling.number_nodes(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    pairs = {(r.word[:k], node) for r in rows for k, node in enumerate(r.nodes)}
    assert {r.word for r in rows} == words
    assert len(pairs) == len({text for text, _ in pairs}) == len({node for _, node in pairs})
    assert [r.word for r in sorted(rows, key=lambda r: r.place)] == sorted(words)


def test_variants_equal_a_comparison_of_all_pairs(spark, ranges):
    draw = random.Random(4)
    words = {"".join(draw.choices("abcÿ", k=draw.randint(3, 6))) for _ in range(350)} | {"aaaa", "aaaaa", "aaaaaa", "z" * 300, "z" * 301}
    counts = {word: 5 ** draw.randint(1, 5) for word in words}
    table = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string")
    assert sorted(tuple(r) for r in spelling.variants(table, ratio=5).collect()) == expected(counts, 5)


def test_long_chains_of_forms_lead_to_their_end(spark):
    words = ["abcdef"[:k] + "zzzzzz"[k:] for k in range(7)]
    table = spark.createDataFrame([(w, 10**k) for k, w in enumerate(words)], "word string, n long")
    assert {r.word: r.root for r in spelling.variants(table).collect()} == dict.fromkeys(words, "abcdef")


def test_words_of_whole_texts_are_counted(spark):
    # Made-up texts: capitals with accents stay, as only A to Z are lowered.
    texts = ["Éclairs éclairs ECLAIRS", "naïveté×naïveté÷", "short words", None, "", "x_abcdef1ABCDEF", "word" * 50_000]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id int, text string, n int")
    lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    wanted = Counter(w for t in lowered for w in re.findall("[A-Za-zÀ-ÿ]+", t) if len(w) >= 6)
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == wanted
    assert spelling.variants(spelling.count_words(docs.limit(0))).count() == 0
