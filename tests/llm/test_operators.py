"""The corpus operators on small rows, against brute force and round trips."""

from __future__ import annotations

import os
import random
import re
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcraft.llm import boosting, bpe, components, fingerprint, language, lattice, lines, minhash, mixture, quality, revisits, toxicity

# Made-up words, enough to make texts that share nothing by chance.
_DRAW = random.Random(5)
WORDS = ["".join(_DRAW.choices("abcdefghijklmnop", k=_DRAW.randint(2, 9))) for _ in range(900)]
DOCS = "doc_id long, text string, ids string, n_tokens int, key int"


def prose(draw, count):
    return " ".join(draw.choices(WORDS, k=count))


def frame(spark, texts, start=0):
    """Documents with extra columns whose names an operator might use itself."""
    return spark.createDataFrame([(start + k, t, "x", 1, 2) for k, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def definition():
    return bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_tokens_equal_the_library_and_decode_to_the_text(spark, definition):
    draw = random.Random(1)
    odd = ["", " ", "aaaaaaaaa", "a\n\n  b\t", "it's 12½ ²x", "<|endoftext|> a<|endoftext|>", "é漢字🙂", "=" * 5000, "word " * 30000]
    odd += ["".join(draw.choices("ab 's\n\té½漢🙂1.", k=draw.randint(1, 60))) for _ in range(300)]
    library = Tokenizer.from_str(definition)
    rows = bpe.decode(bpe.encode(frame(spark, [*odd, None]), definition), definition).orderBy("doc_id").collect()
    for row, text in zip(rows, [*odd, ""], strict=True):
        assert row.ids == library.encode(text, add_special_tokens=False).ids
        assert row.text == text


def jaccard_groups(texts, words, percent):
    """Component of each text by comparing all pairs of shingle sets."""
    split = [re.findall(r"[^\x20\x09-\x0d]+", (t or "").lower()) for t in texts]
    sets = [{tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set() for w in split]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return root, [len(s) for s in sets]


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(2)
    texts = [None, "", " \n", "one", "One", "one two", "x " * 500]
    for _ in range(12):
        base = prose(draw, draw.choice([5, 12, 60])).split()
        for _ in range(6):
            texts.append(" ".join(draw.choice(WORDS) if draw.random() < 0.04 else w for w in base))
    root, sizes = jaccard_groups(texts, 2, 80)
    rows = minhash.near_duplicates(frame(spark, texts), words=2).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id, r.kept) for r in rows] == [(n, c, c == k) for k, (n, c) in enumerate(zip(sizes, root))]
    assert minhash.near_duplicates(frame(spark, [])).count() == 0


def test_one_row_of_each_near_duplicate_group_stays(spark):
    draw = random.Random(15)
    a, b, c = (prose(draw, 60) for _ in range(3))
    rows = [(1, a)] * 5 + [(2, a + " more"), (2, b), (3, c), (3, c), (4, b)]
    out = minhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=2).collect()
    assert sorted(map(tuple, out)) == [(1, a), (2, b), (3, c)]


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    found = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)}


def test_language_is_told_on_texts_not_seen(spark):
    letters = {"aa": "aeioulmn", "bb": "krtszgdu", "cc": "äöüßchwf"}
    draw = random.Random(3)
    text = lambda lang: " ".join("".join(draw.choices(letters[lang], k=5)) for _ in range(12))
    rows = [(k, text(lang), lang) for k, lang in enumerate([*letters] * 40)]
    model = language.train(spark.createDataFrame([*rows, (999, None, "aa"), (1000, "x", None)], "doc_id long, text string, lang string"))
    fresh = [(text(lang), lang) for lang in [*letters] * 20] + [(None, "und"), ("", "und"), ("12 34 !", "und")]
    found = spark.createDataFrame(fresh, "text string, lang string").select("lang", language.predict(model, F.col("text")).alias("p")).collect()
    assert all(r.lang == r.p.lang_pred and 0 <= r.p.score <= 1 for r in found)


def test_code_lengths_come_from_a_distribution():
    windows, counts = np.unique(language._windows("abracadabra abba"), return_counts=True)
    trees = language.ContextTrees({"x": (windows, counts)})
    after = [trees.code_lengths("abr" + chr(c))[0] - trees.code_lengths("abr")[0] for c in range(128)]
    assert 0.9 < sum(2.0 ** -np.array(after)) <= 1.001


def test_lines_keep_the_first_of_each_group(spark):
    draw = random.Random(4)
    notice = prose(draw, 80)
    near = notice.replace(notice.split()[40], "changed", 1)
    own = [prose(draw, 12) for _ in range(6)]
    texts = [f"{own[0]}\n{notice}", f"{notice.upper()}\n{own[1]}\nshort", f"{own[2]}\n\n{own[2]}\nshort", f"{own[3]}\n{own[1]}!", None, "", notice]
    out = [r.text for r in lines.dedupe_lines(frame(spark, texts)).orderBy("doc_id").collect()]
    assert out == [texts[0], f"{own[1]}\nshort", f"{own[2]}\n", own[3], None, "", ""]
    words = lambda t: t.split()
    assert lines.edit_similarity(words(notice), words(near), 0.9)
    assert not lines.edit_similarity(words(own[0]), words(own[1]), 0.8)


def test_lines_with_a_changed_word_are_found(spark):
    draw = random.Random(14)
    first = [prose(draw, draw.randint(10, 40)).split() for _ in range(100)]
    changed = [[*w[:5], "changed", *w[6:]] for w in first]
    out = lines.dedupe_lines(frame(spark, ["\n".join(map(" ".join, x)) for x in (first, changed)])).orderBy("doc_id").collect()
    assert out[0].text.count("\n") == 99
    assert len(out[1].text.splitlines()) <= 2


def test_short_lines_and_lines_without_spaces_repeat_only_if_equal(spark):
    texts = ["Page 12\n你好世界今天天气很好\n---", "Page 13\nPage 12\n***\n\n你好世界今天天气很好", "page 12\n---\n你好世界今天天气真好"]
    out = [r.text for r in lines.dedupe_lines(frame(spark, texts)).orderBy("doc_id").collect()]
    assert out == [texts[0], "Page 13\n***\n", "page 12"]


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(30, 16))
    rows = np.repeat(base, 6, axis=0) + rng.normal(size=(180, 16)) * 0.25
    rows[5] = rows[4]
    labels = rng.integers(0, 2, 180)
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    close = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(close, False)
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, rows[0].tolist(), None), (905, [], 1), (906, [1.0], 1)]
    data = [(k, r.tolist(), int(labels[k])) for k, r in enumerate(rows)] + odd
    out = lattice.near_duplicates(spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")).orderBy("vec_id").collect()
    assert [r.n_links for r in out] == [*close.sum(axis=1).tolist(), *[0] * len(odd)]
    assert all(r.component_id <= r.vec_id and r.kept == (r.component_id == r.vec_id) for r in out)


def test_fingerprints_add_up_and_forget_order(spark):
    a, b, c = (prose(random.Random(k), 40) for k in range(3))
    row = spark.createDataFrame([(f"{a}\n{b}", f"{b}\n\n{a}", a, b, c, None)], "ab string, ba string, a string, b string, c string, none string")
    p = row.select(*[fingerprint.fingerprint(F.col(x)).alias(x) for x in row.columns])
    both = fingerprint.add(F.col("a"), F.col("b"))
    same = [F.col("ab") == F.col("ba"), F.col("ab") == both, fingerprint.remove(F.col("ab"), F.col("a")) == F.col("b"), F.col("a") != F.col("b"), fingerprint.likeness(F.col("none"), F.col("none")) == 1]
    assert all(p.select(*same).first())
    near, far = p.select(fingerprint.likeness(F.col("ab"), F.col("a")), fingerprint.likeness(F.col("ab"), F.col("c"))).first()
    assert near > 0.4 > far


def test_revisits_find_the_latest_earlier_response(spark):
    draw, start = random.Random(8), datetime(2024, 1, 1)
    rows = []
    for k in range(300):
        url = draw.choice(["http://www.Site.example/a/#top", "https://site.example/a?utm_source=x", "https://site.example/b?y=2&x=1", "site.example/b?x=1&y=2", None])
        tag = draw.choice(['"1"', '"2"'])
        rows.append((k, url, start + timedelta(hours=draw.randint(0, 200)), draw.choice([200, 304]), [("ETag", tag), ("X-Own", str(k))]))
    schema = "record_id long, url string, captured_at timestamp, status int, headers array<struct<name:string,value:string>>"
    key = lambda u: u and ("a" if "/a" in u else "b")
    expected = {}
    for k, url, at, status, headers in rows:
        if status == 304:
            earlier = [r for r in rows if r[3] == 200 and url and key(r[1]) == key(url) and (r[2], r[0]) < (at, k)]
            last = max(earlier, key=lambda r: (r[2], r[0]), default=None)
            expected[k] = last[0] if last and last[4][0] == headers[0] else None
    out = revisits.resolve(spark.createDataFrame(rows, schema)).collect()
    assert {r.record_id: r.response_id for r in out} == expected
    merged = next(r for r in out if r.outcome == "resolved")
    assert {h.name: h.value for h in merged.headers}["X-Own"] == str(merged.response_id)


def test_boosted_trees_learn_an_interaction():
    rng = np.random.default_rng(9)
    rows = rng.normal(size=(4000, 4))
    labels = ((rows[:, 0] > 0) ^ (rows[:, 1] > 0)).astype(float)
    model = boosting.fit(rows[:3000], labels[:3000])
    assert ((model.predict(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.95
    assert boosting.fit(rows[:0], labels[:0]).predict(rows[:2]).tolist() == [0.5, 0.5]


def test_quality_scores_hold_on_texts_not_seen(spark):
    draw = random.Random(10)
    good = lambda: prose(draw, 50) + "."
    bad = lambda: " ".join(w.upper() + "!!" for w in prose(draw, 50).split())
    rows = [(f(), y) for _ in range(80) for f, y in ((good, 1), (bad, 0))]
    model = quality.train(spark.createDataFrame(rows, "text string, label int"))
    fresh = spark.createDataFrame([(good(), 1) for _ in range(20)] + [(bad(), 0) for _ in range(20)] + [(None, None)], "text string, label int")
    out = fresh.select("label", quality.score(model, F.col("text")).alias("score")).collect()
    assert all(0 <= r.score <= 1 and (r.label is None or (r.score > 0.5) == bool(r.label)) for r in out)


def test_toxicity_scores_hold_on_texts_not_seen(spark):
    # "grumblesnork" and "flibberwort" stand for insults in this made-up corpus.
    draw = random.Random(11)
    text = lambda toxic: prose(draw, 30) + (" grumblesnork flibberwort " if toxic else " ") + prose(draw, 30)
    rows = [(text(k % 2), k % 2) for k in range(400)]
    model = toxicity.train(spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, label int"), {})
    fresh = spark.createDataFrame([(text(k % 2), k % 2) for k in range(60)] + [(None, 0), ("", 0)], "text string, label int")
    out = fresh.select("label", toxicity.score(model, F.col("text")).alias("score")).collect()
    assert sum((r.score > 0.5) == bool(r.label) for r in out) >= 60


def test_insults_of_few_documents_are_learned(spark):
    # "grumblesnork" stands for an insult in this made-up corpus.
    draw = random.Random(13)
    text = lambda toxic: prose(draw, 15) + (" grumblesnork " if toxic else " ") + prose(draw, 15)
    model = toxicity.train(spark.createDataFrame([(text(k % 8 == 0), int(k % 8 == 0)) for k in range(240)], "text string, label int"), {})
    fresh = spark.createDataFrame([(text(k % 2), k % 2) for k in range(40)], "text string, label int")
    out = fresh.select("label", toxicity.score(model, F.col("text")).alias("score")).collect()
    assert all((r.score > 0.3) == bool(r.label) for r in out)


def test_targets_share_again_what_small_sources_cannot_give():
    assert mixture.targets([100, 100, 10], [1, 1, 2], 210, 2) == [95, 95, 20]
    assert mixture.targets([], [], 0, 2) == []
    shares = mixture.split_quotas({0: 50, 1: 7, 2: 1}, 5, 3)
    assert {s: sum(x.get(s, 0) for x in shares) for s in range(3)} == {0: 50, 1: 7, 2: 1}
    assert max(sum(x.values()) for x in shares) - min(sum(x.values()) for x in shares) <= 1


def test_mixture_meets_targets_and_repeats_at_most_twice(spark):
    draw = random.Random(12)
    rows = [(k, prose(draw, draw.randint(1, 40)), draw.choice(["a", "a", "b", None])) for k in range(600)] + [(900, None, "a"), (901, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = {"a": 1, "b": 5, None: 1}
    out = mixture.draw(docs, weights, total=1.2).toPandas().merge(docs.toPandas(), on="doc_id")
    out["taken"] = out["size"] * out["shards"].map(len)
    for _, part in out.groupby("source", dropna=False):
        assert abs(part["taken"].sum() - part["target"].iloc[0]) <= 20
    assert out["shards"].map(len).max() == 2 and len(out) == 602
    mixed = mixture.mix(docs, weights, total=1.2)
    assert mixed.columns == docs.columns and mixed.count() == out["shards"].map(len).sum()
    assert sorted(mixed.collect(), key=str) == sorted(mixture.mix(docs.repartition(7), weights, total=1.2).collect(), key=str)
    assert mixture.draw(docs.limit(0), weights).count() == 0


def test_rows_that_repeat_an_id_are_mixed_as_often_as_drawn(spark):
    rows = [(k, f"some words {k}", "a") for k in range(40)] + [(99, "delivered again and again", "a")] * 30 + [(99, "another text", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    drawn = mixture.draw(docs, {"a": 1}, total=1.5).agg(F.sum(F.size("shards"))).first()[0]
    assert mixture.mix(docs, {"a": 1}, total=1.5).count() == drawn <= 2 * len(rows)


def test_edit_similarity_equals_a_table_of_all_prefixes():
    def common(one, other):
        row = [0] * (len(other) + 1)
        for x in one:
            new = [0]
            for j, y in enumerate(other):
                new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
            row = new
        return row[-1]

    draw = random.Random(3)
    for _ in range(500):
        one = [draw.randrange(9) for _ in range(draw.randint(1, 30))]
        other = [x for x in one if draw.random() > 0.1] + [draw.randrange(9) for _ in range(draw.randint(0, 2))] or [1]
        edits = len(one) + len(other) - 2 * common(one, other)
        assert lines.edit_similarity(one, other, 0.8) == (edits <= 0.2 * (len(one) + len(other)) + 1e-9)
    # Lines beyond the bit sets' length, with one word in eleven replaced, then one in four.
    long = list(range(5000))
    assert lines.edit_similarity(long, [-x if x % 11 == 1 else x for x in long], 0.8)
    assert not lines.edit_similarity(long, [-x if x % 4 == 1 else x for x in long], 0.8)


def test_without_a_known_language_every_text_is_unknown(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None), (3, "", None)], "doc_id long, text string, lang string")
    found = docs.select(language.predict(language.train(docs), F.col("text")).alias("p")).select("p.*").collect()
    assert [(r.lang_pred, r.score) for r in found] == [("und", 0.0)] * 3
