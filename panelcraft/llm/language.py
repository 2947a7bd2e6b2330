"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to three bytes with frozen
counts.  A byte that a context has not seen costs an escape and is then coded
by the next shorter context, whose probabilities are rescaled to the bytes
still possible; the code lengths of all bytes therefore come from a proper
distribution.  The language with the shortest code for the whole text wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.sampling import sample_per_label
from panelcraft.llm.text import one_model

ORDER = 3
UNKNOWN = "und"
DOCUMENTS_PER_LANGUAGE = 500
_LETTER = regex.compile(r"\p{L}")
_PIECE = 1 << 20


def _windows(text: str) -> np.ndarray:
    """The bytes of a text, each with the ``ORDER`` bytes before it, as one number."""
    data = np.frombuffer(b" " * ORDER + text.encode(), np.uint8).astype(np.int64)
    size = len(data) - ORDER
    return sum(data[k : k + size] << 8 * (ORDER - k) for k in range(ORDER + 1))


class ContextTrees:
    """Frozen context trees of several languages, as cost tables.

    ``windows`` maps a language to its distinct windows and their counts;
    without any language every text is unknown.
    """

    def __init__(self, windows: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = sorted(windows)
        if not windows:
            return
        seen = np.unique(np.concatenate([windows[x][0] for x in self.languages]) & 255)
        self.letters = len(seen) + 1  # the last one stands for every byte not seen
        self._letter = np.full(256, self.letters - 1, np.int64)
        self._letter[seen] = np.arange(len(seen))
        tables = [self._tree(*windows[x]) for x in self.languages]

        size = self.letters
        contexts = [np.unique(np.concatenate([t[k][0] for t in tables])) for k in range(ORDER + 1)]
        offset = np.cumsum([0, *map(len, contexts)])
        chance = np.full((offset[-1] + 1, size, len(tables)), 1 / 256)
        chance[:, -1] *= 256 - len(seen)
        row = np.full(1, offset[-1])  # of the longest known context, for contexts of k - 1 letters
        for k, known in enumerate(contexts):
            parents = row[known % size ** max(0, k - 1)]
            wider = np.tile(row, size if k else 1)
            wider[known] = offset[k] + np.arange(len(known))
            chance[offset[k] : offset[k + 1]] = chance[parents]
            for x, table in enumerate(tables):
                own, counts = table[k]
                at = offset[k] + np.searchsorted(known, own)
                below, new = chance[at, :, x], counts > 0
                escapes, total = new.sum(1, keepdims=True), counts.sum(1, keepdims=True)
                left = np.maximum(np.where(new, 0, below).sum(1, keepdims=True), 1e-12)
                chance[at, :, x] = np.where(new, counts, escapes * below / left) / (total + escapes)
            row = wider
        chance[:, -1] /= max(1, 256 - len(seen))  # each byte not seen gets an equal part
        self._row = row.astype(np.int32)
        self._bits = -np.log2(np.maximum(chance, 1e-12)).astype(np.float32).reshape(-1, len(tables))

    def _tree(self, windows: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each context length, the contexts and their counts of next letters."""
        letters = [self._letter[windows >> 8 * (ORDER - k) & 255] for k in range(ORDER + 1)]
        out = []
        for k in range(ORDER + 1):
            context = np.zeros(len(windows), np.int64)
            for letter in letters[ORDER - k : ORDER]:
                context = context * self.letters + letter
            own, at = np.unique(context, return_inverse=True)
            table = np.bincount(at * self.letters + letters[ORDER], counts, len(own) * self.letters)
            out.append((own, table.reshape(len(own), self.letters)))
        return out

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that each language's tree needs for the whole text."""
        data = self._letter[np.frombuffer(b" " * ORDER + text.encode(), np.uint8)]
        total = np.zeros(len(self.languages))
        for start in range(0, len(data) - ORDER, _PIECE):
            part = data[start : start + _PIECE + ORDER]
            size = len(part) - ORDER
            context = part[:size]
            for k in range(1, ORDER):
                context = context * self.letters + part[k : k + size]
            at = self._row[context] * np.int64(self.letters) + part[ORDER:]
            total += self._bits.take(at, axis=0).sum(axis=0, dtype=np.float64)
        return total

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """Language, its probability among those learned, and bits per byte."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNKNOWN, 0.0, 0.0
        bits = self.code_lengths(text)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.minimum(bits[best] - bits, 0)).sum()), float(bits[best] / len(text.encode()))


def train(examples: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", per_language: int = DOCUMENTS_PER_LANGUAGE) -> dict:
    """Count the byte windows of about ``per_language`` documents of each language.

    Rows without text or language are ignored.  The windows are counted on the
    executors; their sums, bounded by the sample, are collected.
    """
    rows = examples.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.col(id_col).alias("id")).where("text is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                windows, counts = np.unique(_windows(text), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(windows), pa.string()), pa.array(windows), pa.array(counts)], ["lang", "gram", "n"])

    sample = sample_per_label(rows, "lang", "id", per_language).select("text", "lang")
    counted = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    return {lang: (part["gram"].to_numpy(), part["n"].to_numpy()) for lang, part in counted.sort_values("gram").groupby("lang")}


_PREDICTION = "lang_pred string, score double, bits_per_byte double"


@one_model
def _trees(windows: tuple) -> ContextTrees:
    return ContextTrees({lang: (np.frombuffer(a, np.int64), np.frombuffer(b, np.int64)) for lang, a, b in windows})


def predict(model: dict, text: Column) -> Column:
    """A struct ``(lang_pred, score, bits_per_byte)`` for each whole text.

    ``lang_pred`` is ``und`` with score 0 where the text is null or has no
    letter, or where no language was learned; of equal codes the first
    language by name wins.
    """
    frozen = tuple((lang, np.asarray(a, np.int64).tobytes(), np.asarray(b, np.int64).tobytes()) for lang, (a, b) in model.items())

    def run(texts: pa.Array) -> pa.Array:
        trees = _trees(frozen)
        found = [trees.predict(x.as_py()) for x in texts]
        kinds = [pa.string(), pa.float64(), pa.float64()]
        columns = [pa.array([x[k] for x in found], kind) for k, kind in enumerate(kinds)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "bits_per_byte"])

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, _PREDICTION)(text)
