"""Byte-level BPE encoding and decoding of whole texts.

The merges of a published tokenizer are applied to all new words of a block at
once: an index maps each mergeable pair to all its positions, the lowest
active rank is merged everywhere in one step, and only the pairs next to a
merge are indexed anew.  Words met before come from a bounded cache.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.text import one_model, release_memory, row_chunks
from panelcraft.session import spread_small_scan

# Word pattern of byte-level BPE vocabularies (a published constant).
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# New words of so many bytes of text are merged together.
BLOCK_BYTES = 2_000_000
CACHED_WORDS = 150_000
_NONE = np.iinfo(np.int64).max


def _byte_letters() -> dict[str, int]:
    """The letter by which a vocabulary file writes each byte: printable Latin-1
    characters stand for themselves, the others follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def _gather(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Indices of the runs ``start .. start + length`` one after another."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length)


class _Numbers(dict):
    """Numbers words from 0 in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Vocabulary:
    """Merges and tokens of a byte-level BPE file in ``tokenizers`` format."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        vocab, letters = parsed["model"]["vocab"], _byte_letters()
        merges = [m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"]]
        self.left = np.array([vocab[a] for a, _ in merges], np.int64)
        self.right = np.array([vocab[b] for _, b in merges], np.int64)
        self.product = np.array([vocab[a + b] for a, b in merges], np.int64)
        if len(np.unique(self.product)) < len(merges):
            raise ValueError("two merges of this vocabulary make the same token; ranks would not rise along a word")
        keys = self.left << 32 | self.right
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        self._bytes = np.array([vocab.get(c, -1) for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int64)
        spelled = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        self.specials = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
        spelled |= {i: token.encode() for token, i in self.specials.items()}
        self._split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True))) + ")") if self.specials else None
        parts = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self._lengths = np.array([len(p) for p in parts], np.int64)
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._spelling = np.frombuffer(b"".join(parts), np.uint8)
        self.forget()

    def forget(self) -> None:
        """Empty the cache of words."""
        self._numbers = _Numbers({token: k for k, token in enumerate(self.specials)})
        self._ids = np.array([*self.specials.values()], np.int32)
        self._count = np.ones(len(self.specials), np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where((self._keys[at] == keys) & (left >= 0) & (right >= 0), self._order[at], _NONE)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all ``words`` in a row, and the number of ids of each."""
        sizes = np.array([len(w) for w in words], np.int64)
        symbols = np.append(self._bytes[np.frombuffer(b"".join(words), np.uint8)], -1)
        end = len(symbols) - 1
        after, before = np.arange(1, end + 2, dtype=np.int32), np.arange(-1, end, dtype=np.int32)
        heads = np.cumsum(sizes) - sizes
        after[heads + sizes - 1] = end
        before[heads] = end
        after[end] = end

        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(at: np.ndarray) -> None:
            ranks = self._ranks(symbols[at], symbols[after[at]])
            found = ranks < _NONE
            at, ranks = at[found], ranks[found]
            if not len(at):
                return
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            bounds = [0, *cuts.tolist(), len(at)]
            for a, b in zip(bounds, bounds[1:]):
                rank = int(ranks[a])
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(active, rank)
                places[rank].append(at[a:b])

        for start in range(0, end, 1 << 17):
            index(np.arange(start, min(end, start + (1 << 17))))
        while active:
            rank = heapq.heappop(active)
            lists = places.pop(rank)
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            left, right = self.left[rank], self.right[rank]
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]
            if left == right and len(at) > 1:
                at = np.unique(at)
                steps = np.arange(len(at))
                head = np.r_[True, after[at[:-1]] != at[1:]]
                at = at[(steps - np.maximum.accumulate(np.where(head, steps, 0))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbols[at], symbols[gone] = self.product[rank], -2
            after[at] = after[gone]
            before[after[gone]] = at
            previous = before[at]
            index(np.concatenate([at, previous[previous != end]]))
        kept = symbols[:end] >= 0
        return symbols[:end][kept], np.add.reduceat(kept, heads, dtype=np.int64) if len(words) else sizes

    def _words(self, text: str) -> list[str]:
        if not self._split or not self._split.search(text):
            return WORDS.findall(text)
        return [w for part in self._split.split(text) for w in ([part] if part in self.specials else WORDS.findall(part))]

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Token ids of each of ``texts``."""
        if len(self._numbers) > CACHED_WORDS:
            self.forget()
        before = len(self._numbers)
        rows = [np.fromiter(map(self._numbers.__getitem__, self._words(text)), np.int32) for text in texts]
        if new := [word.encode() for word in islice(self._numbers, before, None)]:
            ids, counts = self.merge(new)
            self._ids, self._count = np.append(self._ids, ids.astype(np.int32)), np.append(self._count, counts)
        starts = np.cumsum(self._count) - self._count
        return [self._ids[_gather(starts[row], self._count[row])] for row in rows]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` spell; ids outside the vocabulary spell nothing."""
        ids = ids[(ids >= 0) & (ids < len(self._lengths))]
        return self._spelling[_gather(self._starts[ids], self._lengths[ids])].tobytes()


@one_model
def _vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def _split(batch: pa.RecordBatch, sizes: pa.Array) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of about ``BLOCK_BYTES`` by the ``sizes`` of its rows."""
    bounds = np.append(0, np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)))
    for start, stop in row_chunks(bounds, BLOCK_BYTES):
        yield batch.slice(start, stop - start)


def read_definition(path: str) -> str:
    """The text of a tokenizer file, read once where the job is started."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: ``(doc_id, ids)``, one row per input row.

    ``definition`` is the text of a byte-level BPE file in ``tokenizers``
    format.  The ids equal those of that library without added specials; the
    strings of special tokens inside a text become their ids.  A null or empty
    text has an empty list.  Repeated rows and null ids pass through.  Only
    the two named columns are read, so other columns cannot clash.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(definition)
        for batch in batches:
            for part in _split(batch, pc.binary_length(batch.column(1))):
                ids = vocabulary.encode(text.as_py() or "" for text in part.column(1))
                bounds = np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], ["doc_id", "ids"])
        vocabulary.forget()
        release_memory()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return spread_small_scan(rows).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """Add ``text``, the text that ``ids`` spell, to rows ``(doc_id, ids)``.

    Special tokens are written out.  Bytes that are not UTF-8 become U+FFFD; a
    null list gives an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(definition)
        for batch in batches:
            for part in _split(batch, pc.multiply(batch.column(1).value_lengths(), 4)):
                texts = [vocabulary.decode(np.asarray(ids.values if ids.is_valid else [], np.int64)).decode("utf-8", "replace") for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])
        release_memory()

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
