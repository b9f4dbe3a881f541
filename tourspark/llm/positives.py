"""Quality scores from positive and unlabelled texts.

Good texts are known, bad ones are not: all other text is a mixture of both. The risk of
a classifier on bad text then follows from its risk on the mixture less that on good text,
weighted by the share of good text, which is estimated first. This difference can't be
negative for any true classifier, so it is held at zero, which keeps a flexible model from
overfitting. The model is linear in binned measures of a text's characters, words and lines.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourspark.llm.store import keep

# ASCII characters whose shares are measured one by one or as a class.
CLASSES = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", ".,", "!?", "#$%&*", "|<>{}[]\\^~=_", "\n"]
N_MEASURES = len(CLASSES) + 8
BINS = 10
STEPS = 300
# Texts that one model learns from.
GROUP_ROWS = 5000


def measure(text: str | None) -> list[float]:
    """Shares of character classes, word lengths, and how much a text repeats its words and lines."""
    data = (text or "").encode()
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    bytes_ = np.bincount(np.frombuffer(data, np.uint8), minlength=256) / max(len(data), 1)
    n = max(len(words), 1)
    most = Counter(words).most_common(1)[0][1] if words else 0
    pairs = len(set(zip(words, words[1:]))) / max(len(words) - 1, 1)
    return [*[float(bytes_[list(c.encode())].sum()) for c in CLASSES], float(bytes_[128:].sum()), np.log1p(len(words)),
            sum(map(len, words)) / n, len(set(words)) / n, most / n, pairs, len(set(lines)) / max(len(lines), 1), len(lines) / n]


def measure_texts(docs: DataFrame) -> DataFrame:
    """One row (doc_id, measures) per input row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "measures": [measure(t) for t in batch["text"]]})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {id_type}, measures array<double>")


def binned(measures: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """For every measure, whether it reaches each of its edges; the last column is always 1."""
    over = measures[:, :, None] >= edges[None, :, :]
    return np.hstack([over.reshape(len(measures), -1), np.ones((len(measures), 1))]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _descend(slope_at: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Weights after a fixed number of steps that shorten where a weight has moved much."""
    weights, speed = np.zeros(width, np.float32), np.zeros(width, np.float32)
    for _ in range(STEPS):
        slope = slope_at(weights) + 1e-4 * weights
        speed += slope ** 2
        weights -= 0.3 * slope / (np.sqrt(speed) + 1e-8)
    return weights


def good_share(good: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good texts among mixed ones, from a classifier that tells the two samples apart.

    Where only good texts score that high, the mixture has just this share of what the good texts have. Half of them
    train the classifier and the others are counted, since it finds those that it has seen too good. Of all
    score limits, the one counts whose share is surely lowest, given how many texts lie above it.
    """
    if len(good) < 2:
        return 0.5
    seen, unseen = good[::2], good[1::2]
    weights = _descend(lambda w: (mixed.T @ _sigmoid(mixed @ w) / len(mixed) - seen.T @ (1 - _sigmoid(seen @ w)) / len(seen)) / 2,
                       good.shape[1])
    high, all_ = unseen @ weights, mixed @ weights
    cuts = np.quantile(high, np.linspace(0.05, 0.9, 18))
    above = np.array([(high >= c).mean() for c in cuts])
    found = np.array([(all_ >= c).mean() for c in cuts]) / above
    return float(np.clip(found[np.argmin(found + (len(high) ** -0.5 + len(all_) ** -0.5) / above)], 0.05, 0.99))


def fit_quality(good: np.ndarray, mixed: np.ndarray, share: float) -> np.ndarray:
    """Weights that minimise the non-negative risk on binned measures of good and of mixed texts."""
    loss = lambda s: -np.log(np.maximum(1 - s, 1e-7)).mean()

    def slope(weights: np.ndarray) -> np.ndarray:
        at_good, at_mixed = _sigmoid(good @ weights), _sigmoid(mixed @ weights)
        # With logistic loss: risk of good texts called bad, and of bad texts called good.
        missed = -share * (good.T @ (1 - at_good)) / len(good)
        false = (mixed.T @ at_mixed) / len(mixed) - share * (good.T @ at_good) / len(good)
        # Below zero the estimated risk on bad texts only shows overfitting, so it is led back up.
        return missed + false if loss(at_mixed) - share * loss(at_good) >= 0 else -false

    weights = _descend(slope, good.shape[1])
    # On average a mixed text is good with the probability that the share says; the constant term sees to that.
    scores, low, high = mixed @ weights, -30.0, 30.0
    for _ in range(30):
        middle = (low + high) / 2
        low, high = (middle, high) if _sigmoid(scores + middle).mean() < share else (low, middle)
    weights[-1] += low
    return weights


def _edges(measured: DataFrame) -> np.ndarray:
    """Bin edges of every measure: its quantiles over all texts."""
    points = [*np.linspace(0, 1, BINS + 1)[1:].tolist(), 0.02, 0.05, 0.95, 0.98]
    return np.array(measured.agg(*[F.percentile_approx(F.get("measures", i), points, 10_000) for i in range(N_MEASURES)]).first(), float)


def _trusted(good_ids: DataFrame, most_rows: int) -> DataFrame:
    """At most so many ids, chosen by their hash. A limit on the hash leaves few to sort, however many there are."""
    ids = good_ids.where(F.col("doc_id").isNotNull()).select("doc_id").distinct()
    part = min(1.0, 1.5 * most_rows / max(ids.count(), 1))
    return ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(part * (1 << 30))).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)


def train_quality(measured: DataFrame, good_ids: DataFrame, most_rows: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Bin edges and weights, learned from all texts; None without texts or trusted ones.

    The texts are dealt into groups of about ``GROUP_ROWS``. Each group estimates the share of good texts, then each
    fits a model with the mean of these shares, and the mean of the models is the result.
    """
    # Of rows that share an id, one is enough as an example.
    good = measured.join(F.broadcast(_trusted(good_ids, most_rows)), "doc_id", "left_semi").groupBy("doc_id").agg(F.min("measures").alias("measures"))
    examples, n = _as_array(good.orderBy("doc_id").toPandas()["measures"]), measured.count()
    if not len(examples) or not n:
        return None
    edges = _edges(measured)
    known = measured.sparkSession.sparkContext.broadcast((edges, binned(examples, edges)))
    dealt = measured.select("measures", F.monotonically_increasing_id().alias("place")).select(
        "measures", F.pmod(F.xxhash64("place"), F.lit(-(-n // GROUP_ROWS))).alias("part")).groupBy("part")

    def shares(rows: pd.DataFrame) -> pd.DataFrame:
        edges, good = known.value
        return pd.DataFrame({"n": [len(rows)], "share": [good_share(good, binned(_as_array(rows["measures"]), edges))]})

    share = dealt.applyInPandas(shares, "n long, share double").agg(F.sum(F.col("share") * F.col("n")) / F.sum("n")).first()[0]

    def models(rows: pd.DataFrame) -> pd.DataFrame:
        edges, good = known.value
        weights = fit_quality(good, binned(_as_array(rows["measures"]), edges), share)
        return pd.DataFrame({"at": np.arange(len(weights)), "weight": weights * (len(rows) / n)})

    summed = dealt.applyInPandas(models, "at int, weight double").groupBy("at").agg(F.sum("weight").alias("weight")).orderBy("at")
    return edges, summed.toPandas()["weight"].to_numpy()


def _as_array(measures: pd.Series) -> np.ndarray:
    return np.array([list(m) for m in measures], float).reshape(-1, N_MEASURES)


def score_quality(docs: DataFrame, good_ids: DataFrame, most_rows: int = 5000) -> DataFrame:
    """Probability that each text is a good one: (doc_id, score), one row per input row.

    Takes doc_id and text, and the ids of trusted good texts. All texts train the model, with at most
    ``most_rows`` trusted ones, chosen by a hash of the id. Null and empty texts are
    scored like any other. Without good texts every score is 0.5; repeated rows give repeated
    rows, an empty table an empty result. Other columns are ignored.
    """
    measured = keep(measure_texts(docs), "text-measures")
    shared = docs.sparkSession.sparkContext.broadcast(train_quality(measured, good_ids, most_rows))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = 0.5
            if shared.value and len(batch):
                edges, weights = shared.value
                scores = _sigmoid(binned(_as_array(batch["measures"]), edges) @ weights)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return measured.mapInPandas(score, f"doc_id {id_type}, score double")
