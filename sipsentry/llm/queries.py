"""The training-text operators over a folder of tables, with compact digests of their results.

Every function takes a Spark session and a folder holding ``documents.parquet``
and the other tables, reads the whole table and returns one row per document,
page or vector (packing: per piece).  Digests such as checksums stand for the
texts, tokens and spans that the operators themselves return.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sipsentry.llm import (
    html_text,
    mixing,
    near_duplicates,
    packing,
    quality,
    repeated_lines,
    repeats,
    secrets,
    sharding,
    similar_vectors,
    toxicity,
)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def pack_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document in sequences of at most 2048 tokens, with a checksum of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack_documents(table(spark, sf_dir, "documents"), path)
    return packed.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def scan_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spans of credentials in every document, with counts of the basic kinds and a checksum of their spans."""
    docs = table(spark, sf_dir, "documents").select("doc_id", secrets.secret_spans("text").alias("found"))
    of = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))
    return docs.select(
        "doc_id", of("assign"), of("access"), of("hex"),
        F.sha2(secrets.spans_text(base), 256).alias("base_sha256"), secrets.spans_text(F.col("found")).alias("spans"),
    )


def shard_documents(spark: SparkSession, sf_dir: str, n_shards: int = 16) -> DataFrame:
    """Each document's place in a reproducible shuffle into shards of equally many rows."""
    docs = table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return sharding.shard_rows(docs, ["doc_id"], n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "row_number",
    )


def judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's quality measures and whether it is kept: basic limits first, then the rules' joint verdict."""
    judged = quality.judge_quality(table(spark, sf_dir, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("quality") >= 0.5)).alias("kept"), F.col("quality").alias("probability"), "votes",
    )


def extract_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, sf_dir, "pages")
    return pages.select("page_id", "url", html_text.extract_main_text("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def held_out() -> Column:
    """A fixed fifth of the documents that no classifier learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def scored_documents(docs: DataFrame, labels: DataFrame, columns: list[str]) -> DataFrame:
    """Documents with toxicity ``score`` and ``threshold``; nothing is learned from those held out."""
    return toxicity.score_documents(docs, labels, columns, teaches=~held_out())


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's toxicity score, and whether its language's threshold rejects it."""
    scored = scored_documents(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"), ["doc_id"])
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "threshold", (F.col("score") >= F.col("threshold")).alias("rejected"),
    )


def remove_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats a smaller-numbered one, with a checksum of the words kept."""
    kept = repeats.remove_repeats(table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mixture of one and a half times all words takes."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "source", mixing.n_words("text").alias("words"))
    taken = mixing.words_taken(mixing.mix_sources(docs, F.col("words")))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's class of near-duplicates by four-word runs, and whether it is the one to keep."""
    classes = near_duplicates.near_duplicates(table(spark, sf_dir, "documents"), width=4)
    return classes.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def link_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each embedding's links to near-duplicates of its label, and whether it is the one to keep."""
    linked = similar_vectors.link_vectors(table(spark, sf_dir, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def remove_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines each document loses because others share them, with a checksum of the text left."""
    kept = repeated_lines.remove_repeated_lines(table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
