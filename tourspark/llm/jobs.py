"""The text operators applied to the stored tables: one job per result table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tourspark.llm import (alignment, disclosure, divergence, language_model, mixing, nearest, overlap, positives, sharding, tokens,
                           toxicity, whitening)
from tourspark.llm.store import keep


def documents(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(f"{source}/documents.parquet")


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Words that a mix of all sources at set weights takes from each document."""
    mixed = mixing.mix_sources(documents(spark, source))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def language_quality(spark: SparkSession, source: str) -> DataFrame:
    """Quality counts of every document and whether it reads like its language."""
    return divergence.judge_quality(documents(spark, source))


def even_shards(spark: SparkSession, source: str) -> DataFrame:
    """A shard and a slot for every document, with near-equal bytes per shard."""
    return sharding.shard_by_bytes(documents(spark, source)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Personal data and the words that reveal it, per document, with a digest of the pattern matches."""
    kinds = ("email", "ip", "card", "phone")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return disclosure.find_personal_data(documents(spark, source)).select(
        "doc_id", *[count(k) for k in kinds], F.sha2(joined(base), 256).alias("base_sha256"), joined("spans").alias("spans"))


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """The group of near-duplicates of every document: 85 % of 4-word shingles in common."""
    return overlap.similar_texts(documents(spark, source), width=4, percent=85)


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the highest inner product in 64ths."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    vectors = spark.read.parquet(f"{source}/embeddings.parquet").where(F.forall("embedding", finite)).select(
        "vec_id", scaled.alias("vector"))
    return nearest.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def whitened_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """All embeddings, in 256ths, along the four directions in which they differ most."""
    vectors = spark.read.parquet(f"{source}/embeddings.parquet")
    return whitening.whiten(vectors.select("vec_id", whitening.scaled(F.col("embedding"), 256).alias("vector")), components=4)


def document_tokens(spark: SparkSession, source: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    encoded = tokens.encode_texts(documents(spark, source), os.path.join(folder, "word_bpe_49k.json"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def token_alignment(spark: SparkSession, source: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how well the corpus backs each link."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = alignment.align_tokens(documents(spark, source), os.path.join(folder, "byte_bpe_50k.json"),
                                     os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = keep(aligned.select("row", "doc_id", "n_a", "n_b", "n_groups", digest, "links"), "aligned-documents")
    number = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    return aligned.drop("links").join(alignment.link_counts(aligned), "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *[number(c) for c in ("n_links", "n_best", "count_sum")], "groups_sha256")


def held_out(doc_id: Column, one_in: int = 5) -> Column:
    """One document in so many, by the checksum of its id, is kept from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % one_in == 0


def language_scores(spark: SparkSession, source: str) -> DataFrame:
    """How likely every document is under a language model of the corpus, and under its word counts alone."""
    docs = documents(spark, source).select("doc_id", "text", held_out(F.col("doc_id"), 10).alias("held_out"))
    scored = language_model.score_texts(docs.withColumn("train", ~F.col("held_out")))
    return scored.select("doc_id", held_out(F.col("doc_id"), 10).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def _judged(scores: DataFrame, cut: float) -> DataFrame:
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= cut).cast("int").alias("predicted"))


def toxicity_weights(docs: DataFrame, source: str) -> dict[str, float]:
    """The toxicity classifier fitted to the stored labels, held-out documents aside."""
    labels = docs.sparkSession.read.parquet(f"{source}/labels.parquet").where(~held_out(F.col("doc_id")))
    return toxicity.fit_toxicity(toxicity.labelled_sample(docs, labels, "toxic", most_rows=5000))


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = documents(spark, source)
    return _judged(toxicity.score_toxicity(docs, toxicity_weights(docs, source)), 0.5)


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Quality score of every document, learned from documents marked as good and unmarked ones."""
    labels = spark.read.parquet(f"{source}/labels.parquet")
    good = labels.where(~held_out(F.col("doc_id")) & (F.col("quality") == 1))
    return _judged(positives.score_quality(documents(spark, source), good), 0.3)
