"""Document quality from text statistics, judged by boosted trees."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.boosting import Trees, fit
from panelcraft.llm.text import row_chunks, text_buffers, word_hashes

DOCUMENTS_PER_LABEL = 10_000
# Kinds of bytes whose shares describe a text.
_KINDS = ["lower", "upper", "digit", "blank", "line break", "sentence mark", "exclamation", "other mark", "control", "not ASCII"]
FEATURES = [*_KINDS, "log bytes", "log words", "word length", "distinct words", "commonest word", "word repeats the last", "blanks a word", "bytes a line"]


def _kinds() -> np.ndarray:
    kind = np.full(256, 7)
    kind[:32], kind[127], kind[128:] = 8, 8, 9
    for k, letters in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".,;:'\"-()?", b"!"]):
        kind[list(letters)] = k
    return kind


_KIND = _kinds()


def statistics(column: pa.Array) -> np.ndarray:
    """``FEATURES`` of each whole text, one row each; a null counts as empty."""
    data, bounds = text_buffers(column)
    out = np.zeros((len(bounds) - 1, len(FEATURES)))
    for start, stop in row_chunks(bounds):
        part, edges = data[bounds[start] : bounds[stop]], bounds[start : stop + 1] - bounds[start]
        sizes, rows, kinds = np.diff(edges), stop - start, len(_KINDS)
        counts = np.bincount(np.repeat(np.arange(rows) * kinds, sizes) + _KIND[part], minlength=rows * kinds).reshape(rows, kinds)
        words, first = word_hashes(part, edges)
        number = np.diff(first)
        repeats = np.append(0, np.cumsum(np.append(False, words[1:] == words[:-1])))
        common = np.zeros((rows, 2))
        for row in np.flatnonzero(number):
            own = np.unique(words[first[row] : first[row + 1]], return_counts=True)[1]
            common[row] = len(own), own.max()
        some, letters = np.maximum(number, 1), sizes - counts[:, 3] - counts[:, 4]
        again = repeats[first[1:]] - repeats[np.minimum(first[:-1] + 1, first[1:])]
        other = [np.log1p(sizes), np.log1p(number), letters / some, common[:, 0] / some, common[:, 1] / some, again / some, counts[:, 3] / some, np.log1p(sizes / (counts[:, 4] + 1))]
        out[start:stop] = np.column_stack([counts / np.maximum(sizes, 1)[:, None], *other])
    return out


def _statistics(text: Column) -> Column:
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(list(statistics(texts)), pa.list_(pa.float64()))

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "array<double>")(text)


def train(examples: DataFrame) -> Trees:
    """Trees from rows ``(text, label)``, label 1 for good text.

    Only the statistics of the given rows are collected, so bound their
    number.  Rows without a label are ignored.
    """
    rows = examples.where("label is not null").select(_statistics(F.col("text")).alias("x"), "label").toPandas()
    values = np.stack(rows["x"].to_numpy()) if len(rows) else np.zeros((0, len(FEATURES)))
    order = np.lexsort([*values.T, rows["label"]])  # so that reruns sum in one order
    return fit(values[order], rows["label"].to_numpy(float)[order])


def score(model: Trees, text: Column) -> Column:
    """Probability that each whole text is good; null and empty texts get one too."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(statistics(texts)), pa.float64())

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "double")(text)
