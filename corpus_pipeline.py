"""From raw documents to token ids: clean, de-duplicate, protect, mix and encode a corpus.

Every stage takes the documents that the one before it kept, and its output is written to the shared
work folder before the next one starts, so a lost executor repeats part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import minhash, mixing, privacy, quality, tokens
from cohortkit.sources.storage import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove noisy lines, and documents that are mostly noise or hold no word.

    Documents that are only short or repetitive stay, unlike in ``cohortkit.llm.jobs.document_quality``:
    nearly all of them are of good quality, so dropping them would mostly lose clean text.
    """
    return _documents(quality.clean_lines(docs).where("passes"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return _documents(minhash.drop_near_duplicates(docs))


def protect(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms that agree between documents."""
    return _documents(privacy.pseudonymise(docs, privacy.secret_key()))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and shuffle documents so that small sources weigh more than their size."""
    return _documents(mixing.mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text back."""
    ranks = tokens.read_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    return tokens.encode_bpe(docs.select("doc_id", "source", "text"), ranks, decoded_col="decoded").select(
        "doc_id",
        "source",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        "ids",
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("intact"),
    )


STAGES = [
    ("quality rules", clean),
    ("near copies", drop_copies),
    ("personal data", protect),
    ("source mix", mix),
    ("token ids", encode),
]


def _documents(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, which has the columns of :data:`COLUMNS`."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), "stage")
    return docs
