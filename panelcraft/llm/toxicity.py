"""Toxicity by compression distance.

Two zstandard dictionaries are made from training text: one of windows typical
of toxic documents, one of windows common in ordinary ones.  A window that the
toxic dictionary shortens by some bytes more than the ordinary one is a hit.  How
many windows the toxic dictionary holds, the margin and the probability of each
number of hits are calibrated on labelled documents that neither dictionary has
seen, so rare insults count as soon as they help to tell such documents apart.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.text import one_model
from panelcraft.session import reliable_checkpoint

DOCUMENTS_PER_LABEL = 10_000
DICTIONARY_BYTES = 64 * 1024
# Windows in the toxic dictionary, to choose from.
TOXIC_WINDOWS = tuple(2**k for k in range(13))
MARGINS = (2, 3, 4, 5)
MOST_HITS = 4
# Up to 62 characters without white space.
WINDOW = r"[^ \t-\r]{1,62}"
_CACHED = 500_000


def windows(text: Column) -> Column:
    """The windows of a text in lower case: its words, long ones in pieces."""
    return F.regexp_extract_all(F.lower(text), F.lit(WINDOW), F.lit(0))


class _Distance:
    """Bytes by which the toxic dictionary shortens a window more."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self._toxic, self._ordinary = (self._compressor(x) for x in (toxic, ordinary))
        self._known: dict[str, int] = {}
        plain = bytes(range(200, 216))
        self._frame = len(self._toxic(plain)) - len(plain)

    @staticmethod
    def _compressor(content: bytes) -> Callable[[bytes], bytes]:
        # An empty dictionary is not allowed; eight blanks match nothing that matters.
        words = zstandard.ZstdCompressionDict(content or b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(level=3, dict_data=words, write_content_size=False, write_checksum=False, write_dict_id=False).compress

    def __call__(self, window: str) -> int:
        found = self._known.get(window)
        if found is None:
            if len(self._known) >= _CACHED:
                self._known.clear()
            text = b" " + window.encode() + b" "
            size = len(self._toxic(text))
            # What the toxic dictionary does not shorten cannot be a hit.
            found = self._known[window] = len(self._ordinary(text)) - size if size < len(text) + self._frame else 0
        return found


@one_model
def _distance(toxic: bytes, ordinary: bytes) -> _Distance:
    return _Distance(toxic, ordinary)


def count_hits(dictionaries: tuple[bytes, bytes], text: Column) -> Column:
    """Per whole text, the number of windows that reach each of ``MARGINS``."""

    def run(texts: pa.Array) -> pa.Array:
        distance = _distance(*dictionaries)
        split, out = re.compile(WINDOW).findall, []
        for text in texts:
            found = np.fromiter(map(distance, split((text.as_py() or "").lower())), np.int64)
            out.append([int((found >= margin).sum()) for margin in MARGINS])
        return pa.array(out, pa.list_(pa.int64()))

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "array<long>")(text)


def train(examples: DataFrame, weights: dict[int, float]) -> dict:
    """Dictionaries and calibration from rows ``(text, label)`` with label 0 or 1.

    ``weights`` gives how many documents each row of a label stands for, so
    that probabilities hold for the whole corpus and not for a sample with as
    many toxic as ordinary rows.  Every third row calibrates, the rest fill
    the dictionaries; only the dictionaries' windows and the counts of hits
    are collected.  Rows without text or label are ignored.
    """
    rows = examples.where("text is not null and label is not null").select("text", "label", (F.pmod(F.xxhash64("text"), F.lit(3)) == 0).alias("calibrate"))
    seen, unseen = rows.where("not calibrate").dropDuplicates(["text"]), reliable_checkpoint(rows.where("calibrate"))
    sizes = dict(seen.groupBy("label").count().collect())
    share = sizes.get(1, 0) / max(1, sizes.get(0, 0))
    words = seen.select("label", F.explode(F.array_distinct(windows(F.col("text")))).alias("window")).groupBy("window")
    counted = reliable_checkpoint(words.agg(F.sum(F.col("label")).alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary")))
    expected = F.col("ordinary") * share
    surplus = F.try_divide(F.col("toxic") - expected, F.sqrt(F.col("toxic") + expected * share))
    typical = _first(counted.where(surplus > 0), surplus, TOXIC_WINDOWS[-1])
    common = _first(counted.where("ordinary > 1"), F.col("ordinary"), DICTIONARY_BYTES // 4 + TOXIC_WINDOWS[-1])

    best = None
    for size in sorted({min(n, len(typical)) for n in TOXIC_WINDOWS}):
        chosen = set(typical[:size])
        dictionaries = _content(typical[:size]), _content([w for w in common if w not in chosen])
        for margin, counts in enumerate(_hit_table(unseen, dictionaries, weights)):
            loss = _loss(counts)
            if best is None or loss < best[0]:
                best = loss, {"dictionaries": dictionaries, "margin": margin, "scores": _rising(counts).tolist()}
    return best[1]


def _hit_table(rows: DataFrame, dictionaries: tuple[bytes, bytes], weights: dict[int, float]) -> np.ndarray:
    """Documents by margin, number of hits and label."""
    hits = rows.select("label", F.posexplode(count_hits(dictionaries, F.col("text"))).alias("margin", "hits")).withColumn("hits", F.least("hits", F.lit(MOST_HITS)))
    table = np.zeros((len(MARGINS), MOST_HITS + 1, 2))
    for label, margin, found, count in hits.groupBy("label", "margin", "hits").count().collect():
        table[margin, found, label] = count * weights.get(label, 1.0)
    return table


def _first(counted: DataFrame, order: Column, most: int) -> list[str]:
    """The ``most`` windows that come first by falling ``order``."""
    return [w for (w,) in counted.orderBy(order.desc(), "window").select("window").limit(most).collect()]


def _content(chosen: list[str]) -> bytes:
    """A dictionary of windows, the first of them last, where references are short."""
    return " ".join(["", *reversed(chosen), ""]).encode()[-DICTIONARY_BYTES:] if chosen else b""


def _rising(counts: np.ndarray) -> np.ndarray:
    """Share of toxic documents by number of hits, smoothed, never falling."""
    prior = (counts[:, 1].sum() + 0.5) / (counts.sum() + 1)
    return np.maximum.accumulate((counts[:, 1] + prior) / (counts.sum(axis=1) + 1))


def _loss(counts: np.ndarray) -> float:
    share = np.clip(_rising(counts), 1e-6, 1 - 1e-6)
    return float(-(counts[:, 1] * np.log(share) + counts[:, 0] * np.log(1 - share)).sum())


def score(model: dict, text: Column) -> Column:
    """Probability that each whole text is toxic; a null or empty text has no hit."""
    hits = F.least(F.element_at(count_hits(model["dictionaries"], text), model["margin"] + 1), F.lit(MOST_HITS))
    return F.element_at(F.array(*[F.lit(x) for x in model["scores"]]), (hits + 1).cast("int"))
