"""The corpus operators applied to the tables of a folder.

Every function takes ``(spark, folder)`` and reads ``<folder>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm import bpe, exact, language, lattice, lines, minhash, mixture, quality, toxicity
from panelcraft.llm.sampling import sample_per_label
from panelcraft.session import reliable_checkpoint, spread_small_scan
from panelcraft.sources.tables import read_table

DOCUMENTS = "documents"
LABELS = "labels"
EMBEDDINGS = "embeddings"


def _held_out(doc_id: Column) -> Column:
    """Whether a document is kept back from training: one in four, by its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def token_digests(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of the token ids and of the text they decode to.

    ``vocabulary`` is the path of a byte-level BPE file; by default
    ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    definition = bpe.read_definition(path)
    decoded = bpe.decode(bpe.encode(read_table(spark, folder, DOCUMENTS), definition), definition)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of those labelled."""
    docs = read_table(spark, folder, DOCUMENTS)
    model = language.train(docs.where(~_held_out(F.col("doc_id"))))
    rows = spread_small_scan(docs.select("doc_id", "text"))
    return rows.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), language.predict(model, F.col("text")).alias("found")).select(
        "doc_id", "held_out", "found.*"
    )


def _labelled(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``(text, label)`` of about ``most`` training documents of each label."""
    known = labels.where(~_held_out(F.col("doc_id"))).select("doc_id", F.col(label).alias("label"))
    drawn = sample_per_label(known, "label", "doc_id", most)
    # The sample is bounded by ``most``, so sending it to every executor is safe.
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "label")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    docs = read_table(spark, folder, DOCUMENTS)
    model = quality.train(_labelled(docs, read_table(spark, folder, LABELS), "quality", quality.DOCUMENTS_PER_LABEL))
    return _scored(docs, quality.score(model, F.col("text")), 0.7)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    docs, labels = read_table(spark, folder, DOCUMENTS), read_table(spark, folder, LABELS)
    known = dict(labels.where("toxic is not null").where(~_held_out(F.col("doc_id"))).groupBy("toxic").count().collect())
    weights = {label: max(1.0, count / toxicity.DOCUMENTS_PER_LABEL) for label, count in known.items()}
    model = toxicity.train(reliable_checkpoint(_labelled(docs, labels, "toxic", toxicity.DOCUMENTS_PER_LABEL)), weights)
    return _scored(docs, toxicity.score(model, F.col("text")), 0.3)


def _scored(docs: DataFrame, score: Column, cut: float) -> DataFrame:
    rows = spread_small_scan(docs.select("doc_id", "text")).select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= cut).cast("int"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their two-word shingles."""
    return minhash.near_duplicates(read_table(spark, folder, DOCUMENTS), words=2, percent=80)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with one label and a cosine of 0.93 or more."""
    return lattice.near_duplicates(read_table(spark, folder, EMBEDDINGS), least=0.93)


def source_weights(docs: DataFrame, cycle: tuple[float, ...] = (5, 2, 1)) -> dict[str | None, float]:
    """Weights dealt in turn to the sources by name, a null source last."""
    names = sorted((s for (s,) in docs.select("source").distinct().collect()), key=lambda s: (s is None, s or ""))
    return {name: cycle[k % len(cycle)] for k, name in enumerate(names)}


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of half as much again takes from each document."""
    docs = read_table(spark, folder, DOCUMENTS)
    drawn = mixture.draw(docs, source_weights(docs), total=1.5, most_repeats=2)
    return drawn.withColumn("taken", F.size("shards") * F.col("size")).drop("shards")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that repeat an earlier one."""
    docs = read_table(spark, folder, DOCUMENTS).select("doc_id", "text")
    return lines.dedupe_lines(docs)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose texts differ in white space only."""
    return exact.exact_duplicates(read_table(spark, folder, DOCUMENTS))
