"""Toxicity scores from weak supervision.

Words and word beginnings that turn up mostly in texts marked as toxic are dealt into
many small voters: lexicons of words and lists of patterns. A generative label model
works out from their agreement alone how often each voter is right, and how far voters
repeat each other, and gives every text a probability of being toxic. A linear
classifier learns these probabilities and scores all texts.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tourspark.llm.store import keep

WORDS = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6)
VOTERS = 16  # of each kind
REMEMBERED_WORDS = 200_000


def terms_of(word: str) -> list[str]:
    """What voters can know a word by: itself, and its beginnings as patterns like ``idio*``."""
    return [word, *[word[:n] + "*" for n in BEGINNINGS if len(word) > n]]


def find_terms(text: str | None) -> set[str]:
    return {t for w in set(WORDS.findall((text or "").lower())) for t in terms_of(w)}


def telling_terms(texts: DataFrame, most_terms: int, least_texts: int = 3, least_ratio: float = 25.0) -> list[str]:
    """Terms that mark toxic texts, the best ``most_terms``.

    They are at least ``least_ratio`` times as common in toxic texts as in others, and so often
    that among all terms seen not one is expected to get there by chance.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.iloc[at:at + 500]
                yield pd.DataFrame({"terms": [list(find_terms(text)) for text in rows["text"]], "label": rows["label"].to_numpy()})

    sizes = texts.agg(F.sum("label"), F.count(F.lit(1))).first()
    toxic, clean = sizes[0] or 0, sizes[1] - (sizes[0] or 0)
    found = texts.mapInPandas(find, "terms array<string>, label long").select(F.explode("terms").alias("term"), "label")
    counts = keep(found.groupBy("term").agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("texts"))
                  .where(F.col("texts") >= least_texts), "term-counts")
    others = F.col("texts") - F.col("toxic")
    ratio = ((F.col("toxic") + 0.5) / (toxic + 1)) / ((others + 0.5) / (clean + 1))
    share = (toxic + 1) / (toxic + clean + 2)
    surprise = (F.col("toxic") * F.log(F.col("toxic") / (F.col("texts") * share))
                + F.when(others > 0, others * F.log(others / (F.col("texts") * (1 - share)))).otherwise(0.0))
    best = counts.where(F.col("toxic") > 0).withColumn("surprise", surprise).where(
        (ratio >= least_ratio) & (F.col("surprise") >= float(np.log(max(counts.count(), 1)))))
    return [r.term for r in best.orderBy(F.col("surprise").desc(), "term").limit(most_terms).collect()]


def posterior_labels(votes: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each text is toxic, from the votes alone (texts x voters, 0 or 1).

    Expectation maximisation fits how often each voter speaks up in toxic and in other texts. A
    silent voter abstains; only the silence of all speaks for a clean text. A voter that repeats
    others, given the label, counts for less.
    """
    if not len(votes):
        return np.zeros(0)
    spoken = votes.any(axis=1)
    votes = np.column_stack([votes, ~spoken]).astype(float)
    belief = np.where(spoken, 0.8, 0.05)
    for _ in range(rounds):
        toxic, clean = belief.sum() + 1, (1 - belief).sum() + 1
        hit = (belief @ votes + 0.5) / (toxic + 1)
        alarm = ((1 - belief) @ votes + 0.5) / (clean + 1)
        alarm[:-1] = np.minimum(alarm, hit)[:-1]
        rest = votes - belief[:, None] * hit - (1 - belief)[:, None] * alarm
        spread = np.sqrt((rest ** 2).mean(axis=0)) + 1e-9
        repeats = np.abs(rest.T @ rest / len(votes) / spread / spread[:, None])[:-1, :-1]
        weight = np.append(1 / np.where(repeats > 0.1, repeats, 0).sum(axis=0).clip(1), 1.0)
        logit = np.log(toxic / clean) + votes @ (weight * np.log(hit / alarm))
        belief = 1 / (1 + np.exp(-logit.clip(-30, 30)))
    return belief


def fit_linear(found: list[list[int]], n_terms: int, targets: np.ndarray, rounds: int = 300, penalty: float = 1e-3) -> np.ndarray:
    """Logistic regression of ``targets`` on the terms of each text; the last weight is the constant."""
    rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
    terms = np.array([t for f in found for t in f], int)
    weights, speed = np.zeros(n_terms + 1), np.zeros(n_terms + 1)
    for _ in range(rounds):
        logit = np.bincount(rows, weights[terms], len(found)) + weights[-1]
        error = 1 / (1 + np.exp(-logit.clip(-30, 30))) - targets
        slope = np.append(np.bincount(terms, error[rows], n_terms), error.sum()) / max(len(found), 1) + penalty * np.append(weights[:-1], 0)
        speed += slope ** 2
        weights -= 0.5 * slope / (np.sqrt(speed) + 1e-8)
    return weights


def fit_toxicity(labelled: DataFrame, most_terms: int = 4000) -> dict[str, float]:
    """Weights of the linear classifier by term; the constant is under the empty term.

    ``labelled`` is a bounded sample with text and label (1 toxic, 0 not). Without any toxic text
    the weights say that nothing is toxic.
    """
    terms = telling_terms(labelled, most_terms)
    number = {t: i for i, t in enumerate(terms)}

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"found": [sorted(number[t] for t in find_terms(text) if t in number) for text in batch["text"]]})

    found = [list(f) for f in labelled.select("text").mapInPandas(find, "found array<int>").toPandas()["found"]]
    if not terms:
        return {"": -5.0}
    # Words go to the lexicon voters, beginnings to the pattern voters.
    voter = np.array([zlib.crc32(t.encode()) % VOTERS + VOTERS * t.endswith("*") for t in terms])
    votes = np.zeros((len(found), 2 * VOTERS), bool)
    for row, hits in zip(votes, found):
        row[voter[hits]] = True
    weights = fit_linear(found, len(terms), posterior_labels(votes[:, votes.any(axis=0)]))
    return {**dict(zip(terms, weights[:-1].tolist())), "": float(weights[-1])}


def toxicity_score(spark: SparkSession, weights: dict[str, float]) -> Callable[[Column], Column]:
    """The classifier as a column function: score between 0 and 1 of a text column.

    Null and empty texts get the score of a text without any telling term.
    """
    shared = spark.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, known = shared.value, {}
        for texts in batches:
            logits = []
            for text in texts:
                hits: set[str] = set()
                for word in set((text or "").lower().split()):
                    terms = known.get(word)
                    if terms is None:
                        terms = known[word] = tuple(t for t in find_terms(word) if t in weights)
                    if terms:
                        hits.update(terms)
                logits.append(weights[""] + sum(weights[t] for t in sorted(hits)))
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(logits, float), -30, 30))))

    return score


def score_toxicity(docs: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Score of every text: (doc_id, score), one row per input row.

    Takes doc_id and text. Repeated rows give repeated rows, an empty table an empty result.
    Other columns are ignored.
    """
    return docs.select("doc_id", toxicity_score(docs.sparkSession, weights)(F.col("text")).alias("score"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most_rows: int) -> DataFrame:
    """Texts with a known label: (doc_id, text, label), at most ``most_rows`` of each of the labels 0 and 1.

    Which rows are taken depends on a hash of the id alone. Rows without a label don't count.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).groupBy("doc_id").agg(
        F.max(F.col(label).cast("long")).alias("label"))
    some = lambda value: known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    # At most twice most_rows ids: small enough for every task.
    return keep(docs.select("doc_id", "text").join(F.broadcast(some(0).unionByName(some(1))), "doc_id"), "labelled-sample")
