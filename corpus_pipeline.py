"""Prepares a training corpus from raw documents, in five stages.

Toxic documents go, of near-duplicates one stays, personal data is taken out, sources are
mixed to their target weights, and the texts become token ids. Every stage works on the
documents that the one before it left, read back from files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tourspark.llm.disclosure import remove_personal_data
from tourspark.llm.jobs import toxicity_weights
from tourspark.llm.mixing import mix_sources
from tourspark.llm.overlap import similar_texts
from tourspark.llm.store import beside, keep
from tourspark.llm.tokens import encode_texts
from tourspark.llm.toxicity import toxicity_score


def row_key() -> Column:
    """Tells rows apart whose ids repeat; rows with the same id and text have the same key."""
    return F.xxhash64("doc_id", "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier scores below one half.

    Null and empty texts stay, and repeated rows stay or go together.  Only texts pass through the classifier;
    the rows are then filtered by a list of the toxic ones.
    """
    score = toxicity_score(spark, toxicity_weights(docs, sf_dir))(F.col("text"))
    toxic = keep(docs.select(F.xxhash64("text").alias("toxic_text"), score.alias("score")).where("score >= 0.5")
                 .select("toxic_text").distinct(), "toxic-texts")
    return docs.join(beside(toxic), F.xxhash64(docs["text"]) == F.col("toxic_text"), "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80 % of its 5-word shingles.

    Ids may repeat or be null: rows are compared by their texts alone.  Of rows with the same id and text one stays;
    null and empty texts are like no other.
    """
    groups = keep(similar_texts(docs.select(row_key().alias("doc_id"), "text"), width=5, percent=80)
                  .select("doc_id", "component_id").distinct(), "near-duplicates")
    grouped = groups.join(groups.groupBy("component_id").count().where("count > 1"), "component_id").select(
        F.col("doc_id").alias("key"), "component_id")
    named = docs.select(row_key().alias("key"), "doc_id")
    ids = named.join(beside(keep(grouped, "grouped")), "key")
    first = ids.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first"))
    dropped = keep(ids.join(first, "component_id").where(F.col("key") != F.col("first.key")).select(
        F.col("key").alias("dropped_key")).distinct(), "duplicates")
    repeated = keep(named.groupBy("key").count().where("count > 1").select(F.col("key").alias("repeated_key")), "repeated-rows")
    left = docs.join(beside(dropped), row_key() == F.col("dropped_key"), "left_anti")
    again = row_key() == F.col("repeated_key")
    once = left.join(beside(repeated), again, "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(beside(repeated), again, "left_anti").unionByName(once)


def remove_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and the words that reveal it replaced in their texts."""
    clean = remove_personal_data(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it: not at all, once or twice.

    Null and empty texts have no words to give and are left out; rows with the same id and text are taken equally often.
    """
    mixed = mix_sources(docs.select(row_key().alias("doc_id"), "text", "source"))
    copies = keep(mixed.groupBy(F.col("doc_id").alias("mixed_key")).agg(F.max("copies").alias("mixed_copies")), "copies")
    taken = docs.join(beside(copies.where(F.col("mixed_copies") > 0)), row_key() == F.col("mixed_key"))
    return taken.withColumn("mixed_copy", F.explode(F.sequence(F.lit(1).cast("long"), "mixed_copies"))).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text decoded from them; null and empty texts have none."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", remove_private),
    ("source_mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
