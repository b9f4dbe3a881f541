"""Toxicity and quality scores on held-out texts, and the corpus pipeline. Insults and junk are made up for the tests."""

import os
import random

import pytest

import corpus_pipeline
from tourspark.llm.positives import score_quality
from tourspark.llm.toxicity import fit_toxicity, labelled_sample, score_toxicity

DATA = os.environ["TEST_DATA_DIR"]


def texts(n, spoil, seed):
    r = random.Random(seed)
    word = lambda: "".join(r.choices(["ba", "do", "ki", "lu", "me", "ra"], k=r.randint(1, 4)))
    made = []
    for i in range(n):
        words = [word() for _ in range(r.randint(20, 90))]
        bad = i % 4 == 0
        made.append((i, " ".join(spoil(r, words) if bad else words), int(bad)))
    return made


def test_toxicity_of_unseen_texts(spark):
    def insult(r, words):
        for _ in range(3):
            words.insert(r.randrange(len(words)), r.choice(["zorkface", "grubling", "zorkhead"]))
        return words

    seen, unseen = texts(400, insult, 1), texts(200, insult, 2)
    docs = spark.createDataFrame(seen, "doc_id long, text string, score long")
    labels = docs.select("doc_id", docs["score"].alias("toxic")).unionByName(
        spark.createDataFrame([(None, 1), (1, None), (9999, 1)], "doc_id long, toxic long"))
    weights = fit_toxicity(labelled_sample(docs, labels, "toxic", 150))
    tests = spark.createDataFrame(unseen + [(900, None, 0), (901, "", 0)], "doc_id long, text string, score long")
    got = {r.doc_id: r.score for r in score_toxicity(tests, weights).collect()}
    assert all((got[i] >= 0.5) == bool(bad) for i, _, bad in unseen) and got[900] == got[901] < 0.5
    nothing = labelled_sample(docs, labels.limit(0), "toxic", 150)
    assert all(r.score < 0.5 for r in score_toxicity(tests, fit_toxicity(nothing)).collect())


def test_quality_from_positive_texts_only(spark):
    data = texts(1200, lambda r, words: [w.upper() + "$$" for w in words], 3)
    docs = spark.createDataFrame(data + [(5000, None, 0), (5001, "", 0)], "doc_id long, text string, measures long")
    good = docs.where("measures == 0 and doc_id % 3 == 1 and doc_id < 5000").select("doc_id")
    got = {r.doc_id: r.score for r in score_quality(docs, good).collect()}
    assert len(got) == 1202 and all(0 <= s <= 1 for s in got.values())
    assert sum((got[i] < 0.3) == bool(bad) for i, _, bad in data) >= 0.98 * len(data)
    assert {r.score for r in score_quality(docs, good.limit(0)).collect()} == {0.5}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer file")
def test_pipeline_stages_keep_columns_and_take_effect(spark):
    folder = os.path.join(DATA, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
    mixed = docs.toPandas()
    assert 0 < mixed["doc_id"].nunique() < before
    assert mixed["doc_id"].value_counts().max() == 2
    assert not mixed["text"].str.contains(r"@[a-z0-9]+\.example", regex=True).any()


def test_pipeline_keeps_unlike_texts_whose_ids_repeat(spark):
    r = random.Random(2)
    word = lambda: "".join(r.choices("abcdefgh", k=5))
    unlike = [" ".join(word() for _ in range(60)) for _ in range(6)]
    rows = [(1, unlike[0]), (1, unlike[1]), (None, unlike[2]), (None, unlike[3]), (1, None), (2, ""), (3, unlike[4]),
            (4, unlike[4] + " more"), (3, unlike[4]), (5, unlike[5])]
    docs = spark.createDataFrame([(i, t, "s", 7) for i, t in rows], "doc_id long, text string, source string, key int")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    want = [(i, t) for at, (i, t) in enumerate(rows) if at not in (7, 8)]
    assert sorted(((x.doc_id, x.text) for x in left.collect()), key=repr) == sorted(want, key=repr)
    mixed = corpus_pipeline.mix(spark, docs, "").groupBy("doc_id", "text").count().toPandas()
    assert mixed["count"].max() <= 4 and mixed["text"].str.len().min() > 0  # one row is there twice
