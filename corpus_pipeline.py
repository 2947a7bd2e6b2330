"""From raw documents to token ids of a training mix.

``STAGES`` lists the steps in order.  Each takes the session, the documents
that the step before left, and the folder of the corpus tables.  ``run``
stores every step's result, so a lost executor costs one step's work at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm import bpe, jobs, language, lines, minhash, mixture
from panelcraft.session import work_folder
from panelcraft.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is told; texts without a letter go."""
    model = language.train(docs)
    return docs.where(language.predict(model, F.col("text"))["lang_pred"] != language.UNKNOWN)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without lines that an earlier document has; emptied ones go."""
    cleaned = lines.dedupe_lines(docs).where(F.trim("text") != "")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return minhash.drop_near_duplicates(docs, words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A weighted mix of half as many words again, shuffled; documents may repeat."""
    return mixture.mix(docs, jobs.source_weights(docs), total=1.5, most_repeats=2)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document; ``bpe.decode`` gives the text back."""
    return bpe.encode(docs, bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("encode", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    target, docs = work_folder(spark, "corpus"), read_table(spark, folder, jobs.DOCUMENTS)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
