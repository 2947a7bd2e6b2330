"""Exact duplicates against a comparison of all texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from panelcraft.llm import exact


def test_trie_keeps_every_text_once_with_its_first_row():
    draw, trie, known = random.Random(3), exact.PatriciaTrie(), {}
    for k in range(3000):
        text = bytes(draw.choices(b"ab", k=draw.randint(0, 9))) * draw.choice([1, 1, 40])
        row = (-draw.randint(0, 5), k)
        first, copies = known.get(text, (row, 0))
        known[text] = min(first, row), copies + 1
        trie.add(text, row)
    assert {text: (row, copies) for text, row, copies in trie.texts()} == known


def test_spilled_subtrees_and_the_rest_make_up_the_whole():
    trie, texts = exact.PatriciaTrie(), [bytes([97 + k % 5]) + str(k).encode() for k in range(200)]
    for k, text in enumerate(texts):
        trie.add(text, (0, k))
    found = []
    while trie.held:
        found += trie.spill()
    assert sorted(text for text, _, _ in [*found, *trie.texts()]) == sorted(texts)


def expected(rows):
    groups = {}
    for id_, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0d]", "", text or ""), []).append((-len(text or ""), id_))
    for id_, text in rows:
        plain = re.sub(r"[\x20\x09-\x0d]", "", text or "")
        keep = min(groups[plain])[1]
        yield id_, keep, len(groups[plain]), id_ == keep, hashlib.sha256(plain.encode()).hexdigest()


# Made-up texts with every kind of white space, and some that only look alike.
ODD = ["", None, " \t\r\n\v\f", "a b", "ab", "a b", "A b", "é" * 3, "é", "x" * 90_000, "x" * 89_999 + "y", "x " * 90_000, "\0", "a\0b"]


@pytest.mark.parametrize("trie_bytes", [exact.TRIE_BYTES, 2000])
def test_groups_equal_a_comparison_of_all_texts(spark, trie_bytes):
    draw = random.Random(8)
    texts = [*ODD, *(" ".join(draw.choices(["on", "off", "of", "f"], k=draw.randint(1, 4))) for _ in range(400)), *["hot  text"] * 300, "hot text"]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(k, t, "x", 0) for k, t in rows], "doc_id long, text string, keep string, size int").repartition(5)
    found = exact.exact_duplicates(docs, trie_bytes=trie_bytes).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == list(expected(rows))


def test_missing_and_repeated_ids_and_no_rows(spark):
    rows = spark.createDataFrame([(None, "a"), (4, "a"), (4, "a"), (None, "b")], "doc_id long, text string")
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact.exact_duplicates(rows).collect()}
    assert found == {(None, 4, 3, False), (4, 4, 3, True), (None, None, 1, False)}
    assert exact.exact_duplicates(rows.limit(0)).count() == 0
