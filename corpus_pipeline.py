"""A training corpus from raw documents: clean, deduplicate, redact, mix and pack.

``STAGES`` lists the stages in order.  Each takes a Spark session, the rows that
the stage before it kept, and the folder of tables; all but the last return
documents.  ``run`` applies them to the ``documents`` table and writes what each
stage returns, so that the next one reads it instead of computing it again.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sipsentry.llm import mixing, near_duplicates, packing, queries, secrets
from sipsentry.session import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below their language's threshold."""
    scored = queries.scored_documents(docs, queries.table(spark, sf_dir, "labels"), COLUMNS)
    return scored.where("score < threshold").select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    kept = near_duplicates.near_duplicates(docs).where("kept").select(F.col("doc_id").alias("id"), "check")
    checked = docs.withColumn("check", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    one_each = checked.join(kept, checked["doc_id"].eqNullSafe(kept["id"]) & (checked["check"] == kept["check"]), "left_semi")
    # Rows repeated in full match the one kept of them as often as they occur.
    return one_each.dropDuplicates(["doc_id", "check"]).select(COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced."""
    redacted = docs.withColumn("text", secrets.redact_secrets("text"))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often and as far as their source's weight asks for."""
    mixture = mixing.mix_sources(docs, mixing.n_words("text"), block_words=2048, slots_per_shard=2048)
    mixed = mixing.mixed_texts(mixture)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths, ready for training."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
