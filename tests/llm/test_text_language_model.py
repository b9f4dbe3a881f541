"""Language model scores against plain counts. All texts are made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from tourspark.llm import language_model


def texts():
    r = random.Random(6)
    words = [["".join(r.choices(letters, k=r.choice([2, 3, 5]))) for _ in range(150)] for letters in ("aeimnrst", "bdgkloux")]
    found = [" ".join(r.choices(words[i % 2], k=r.choice([5, 40, 200]))) for i in range(400)]
    return [*found, None, "", " \n\t", "É é\x1cx", "never seen before words", "WORD " * 5000, found[0]]


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARED_WORDS", 60)  # most words are counted by the join
    rows = [(i, t, i % 10 != 4, 1.0) for i, t in enumerate(texts())]
    table = spark.createDataFrame(rows, "doc_id long, text string, train boolean, score double").repartition(5)
    got = language_model.score_texts(table).toPandas().set_index("doc_id")

    split = {i: [*(t or "").encode().lower().split(), b""] for i, t, *_ in rows}
    counts = Counter(w for i, _, train, _ in rows if train for w in split[i])
    total = sum(counts.values())
    base = lambda w: math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1)))
    assert set(got["train_tokens"]) == {total} and len(got) == len(rows)
    for i, words in split.items():
        assert (got.n_tokens[i], got.n_known[i]) == (len(words), sum(counts[w] > 0 for w in words))
        assert math.isclose(got.base_score[i], sum(map(base, words)), rel_tol=1e-9)
    unseen = got.loc[[i for i, _, train, _ in rows[:400] if not train]]
    assert unseen["score"].sum() > unseen["base_score"].sum() * 0.99  # words tell which ones follow
    assert np.isfinite(got["score"]).all() and (got["score"] < 0).all()
    assert language_model.score_texts(table.limit(0)).count() == 0


def test_all_continuations_share_a_probability_of_one():
    rng = np.random.default_rng(3)
    groups = language_model.CLASSES ** 2
    weights = language_model.first_weights(rng.integers(0, 50, groups).astype(float))
    weights[language_model.CLASSES + 1:] = rng.normal(size=(1 << language_model.ROW_BITS, language_model.CLASSES))
    part = lambda g: language_model.Slice(0, 1, [], np.array([5, 9, (int(g) << 32) | 7]), np.zeros(3, int))
    total = sum(math.exp(language_model.text_scores(weights, part(g))[2]) for g in range(groups))
    assert abs(total - 1) < 1e-4


def test_every_word_of_training_texts_is_learned_from(spark):
    rows = [(i, f"a{i} b{i} c{i}", True) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, train boolean").repartition(1)
    words = sorted({b"", *(w.encode() for _, t, _ in rows for w in t.split())})
    groups = np.arange(len(words))
    codes = spark.sparkContext.broadcast((words, groups))
    before = language_model.first_weights(np.ones(language_model.CLASSES ** 2))
    after = language_model.train(table, before.copy(), codes)
    part = next(language_model.slices(pa.array([t for _, t, _ in rows]), language_model.Codes(words, groups)))
    places = language_model.rows_for(language_model.features(part), 0)[:, 1:]
    assert (after[places] != before[places]).any(axis=2).all()


def test_a_step_moves_each_row_by_the_sum_of_its_errors():
    rng = np.random.default_rng(8)
    n, rows = 300, language_model.ROWS
    hashes = rng.integers(0, 1 << 63, 150).astype(np.uint64)[rng.integers(0, 150, (n, 3)) // rng.integers(1, 60, (n, 3))]
    groups = rng.integers(0, language_model.CLASSES ** 2, n)
    weights = rng.normal(size=(rows, language_model.CLASSES)).astype(np.float32)
    want, speed, times = weights.astype(float), np.zeros(rows), np.zeros(rows)
    for within, chosen in ((np.zeros(n, int), groups // language_model.CLASSES), (groups // language_model.CLASSES + 1, groups % language_model.CLASSES)):
        slope = np.zeros(want.shape)
        places = language_model.rows_for(hashes, within)
        for own, right in zip(places, chosen):
            powers = np.exp(want[own].sum(axis=0))
            for row in own[1:]:
                slope[row] += powers / powers.sum() - np.eye(language_model.CLASSES)[right]
                times[row] += 1
        speed += (slope ** 2).mean(axis=1)
        want -= language_model.SPEED * slope / np.sqrt(speed + 1)[:, None]
    own_speed, seen = np.zeros(rows, np.float32), np.zeros(rows, np.float32)
    language_model.learn(weights, own_speed, seen, hashes, groups)
    assert np.allclose(weights, want, atol=1e-4) and (seen == times).all() and times.max() > 2
