"""Jobs over the corpus tables: each applies one operator to a whole table.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as Parquet, and
returns ids with digests of what the operator made.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import (
    lexical,
    minhash,
    mixing,
    nearest,
    negatives,
    privacy,
    quality,
    sharding,
    tokenfiles,
    tokens,
    urls,
    vectors,
)
from cohortkit.sources.storage import fresh_path

#: Sites with a fixed verdict, for whole hosts with their subdomains or for parts of them.
SITE_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]
#: Words in the names of gambling, adult, pill, spam and advertising sites, whose pages all count as bad.
BAD_SITE_WORDS = ["ads", "adult", "bets", "betting", "casino", "gambling", "pills", "poker", "porn", "spam", "viagra", "xxx"]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url.

    Path templates are learnt from two kinds of labels. A page is bad if its host has one of
    :data:`BAD_SITE_WORDS` as a whole word, whatever its document is like: good text doesn't make such a
    site wanted. For other pages the label of the document taken from them counts, whose id ends the url:
    toxic ones are bad, and those of low quality.
    """
    document = F.regexp_extract("url", r"(?s)^.*?://[^/?#]*[^?#]*?/(\d{1,18})(?:\.\w+)?/?(?:[?#]|$)", 1)
    labels = _table(spark, data_dir, "labels").groupBy(F.col("doc_id").alias("_document")).agg(
        F.max((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad")
    )
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    known = pages.withColumn("_document", document.try_cast("bigint"))
    bad_site = urls.url_host(F.col("url")).rlike(rf"(?<!\p{{L}})(?:{'|'.join(BAD_SITE_WORDS)})(?!\p{{L}})")
    labelled = known.join(labels, "_document", "left").withColumn("bad", F.when(bad_site, True).otherwise(F.col("bad")))
    return urls.judge_urls(labelled, SITE_RULES)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: four-word shingles, similarity 0.8 or more."""
    return minhash.near_duplicates(_table(spark, data_dir, "documents"), width=4)


def embedding_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more, and how many partners each has."""
    return vectors.linked_vectors(_table(spark, data_dir, "embeddings"), "vec_id", "embedding")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and repetition counts of every document, and whether it survives line cleaning.

    Documents of fewer than 10 words, or with over a fifth of their words in repeated windows,
    fail before the lines are judged.
    """
    docs = _table(spark, data_dir, "documents")
    docs = docs.withColumn("stats", quality.text_statistics(F.col("text")))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        quality.clean_lines(docs)
        .select("doc_id", "stats.*", failed.alias("base_failed"), (~failed & F.col("passes")).alias("kept"), "lost")
    )


def private_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """All documents with pseudonyms in place of personal data.

    Without a secret ``key`` pseudonyms agree only within this call (see ``privacy.secret_key``).
    """
    return privacy.pseudonymise(_table(spark, data_dir, "documents"), key or privacy.secret_key())


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Deal all documents into shards of equal bytes, counting 16 bytes of overhead for each."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    docs = _table(spark, data_dir, "documents").withColumn("size", size)
    dealt = sharding.shard_by_bytes(docs, F.col("size"), shards, "doc_id", "text")
    return dealt.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shuffled mix of all documents in which small sources weigh more than their size."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Byte-level BPE ids of every document, decoded again; digests of both.

    ``tokenizers`` is the folder of the tokenizer files, by default ``$TOKENIZER_DIR``.
    """
    ranks = tokens.read_ranks(f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return tokens.encode_bpe(docs, ranks, decoded_col="decoded").select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_files(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token files of all documents, read back: where each begins, its length and a checksum.

    ``tokenizers`` is the folder of the tokenizer files, by default ``$TOKENIZER_DIR``. Documents
    end with id 1. The files stay in a fresh folder under the work folder.
    """
    with open(f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as file:
        rules = file.read()
    path = fresh_path(spark, "token-files")
    docs = _table(spark, data_dir, "documents")
    tokenfiles.write_token_files(docs, path, rules, end_id=1, simplify=tokenfiles.ignore_case_and_marks)
    return tokenfiles.read_token_files(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings with the highest inner product for every hundredth one."""
    return nearest.top_products(_table(spark, data_dir, "embeddings"), "vec_id", "embedding", F.expr("id % 100 = 0"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best by their terms."""
    return lexical.rank_documents(spark, _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding.

    Every seventh label is moved on by one, so that some near neighbours carry another label.
    """
    label = F.expr("if(vec_id % 7 = 0, (label + 1) % 10, label)")
    rows = _table(spark, data_dir, "embeddings")
    return negatives.hard_negatives(rows, "vec_id", "embedding", label, F.expr("id % 100 = 0"))
