"""Source mixing and sharding over small tables with odd rows, made up for the tests."""

import random
import zlib

import numpy as np

from tourspark.llm.mixing import mix_sources, settle, source_targets
from tourspark.llm.sharding import shard_by_bytes

SCHEMA = "doc_id long, text string, source string, size string"  # size clashes with a column of the result


def rows(n=400):
    r = random.Random(5)
    return [(i, " ".join(["w"] * r.randint(1, 300)), r.choice("aaab"), "x") for i in range(n)] + [
        (90000, None, "a", None), (90001, "", None, None), (90002, "one two", None, None), (90002, "one two", None, None)]


def targets_by_resharing(sizes, weights, share, most):
    left, open_, target = share * sum(sizes), list(range(len(sizes))), [0.0] * len(sizes)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > most * sizes[i]]
        for i in full or open_:
            target[i] = most * sizes[i] if full else unit * weights[i]
            left -= target[i]
        open_ = [i for i in open_ if i not in full] if full else []
    return target


def test_targets_equal_resharing_round_by_round(spark):
    sizes = [50, 1000, 10, 700, 3]
    table = spark.createDataFrame([(chr(97 + i), s) for i, s in enumerate(sizes)], "source string, size long")
    got = {r.source: r.target for r in source_targets(table, (5, 2, 1), 1.5, 2).collect()}
    want = targets_by_resharing(sizes, [5, 2, 1, 5, 2], 1.5, 2)
    assert np.allclose([got[chr(97 + i)] for i in range(5)], want)


def test_settling_keeps_words_and_expected_copies():
    sizes, start = np.array([10.0, 7.0, 3.0, 12.0, 5.0]), np.array([0.3, 0.6, 0.5, 0.2, 0.7])
    r = np.random.default_rng(1)
    ends = np.array([settle(sizes, start, r.random(5)) for _ in range(20000)])
    assert np.allclose(ends @ sizes, start @ sizes)
    assert ((ends > 0) & (ends < 1)).sum(axis=1).max() <= 1
    assert np.allclose(ends.mean(axis=0), start, atol=0.02)


def test_mix_meets_targets_and_reruns_agree(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    got = mix_sources(docs, slice_rows=30).toPandas()  # several slices and levels
    assert len(got) == docs.count()
    assert got["copies"].between(0, 2).all()
    taken = (got["copies"] * got["size"]).groupby([got["source_size"], got["target"]]).sum()
    for (_, target), words in taken.items():
        assert abs(words - target) <= 3
    again = mix_sources(docs.repartition(5), slice_rows=30).toPandas()
    key = ["doc_id", "copies"]
    assert got.sort_values(key)[key].values.tolist() == again.sort_values(key)[key].values.tolist()


def test_shards_are_even_and_slots_gapless(spark):
    data = rows(3000) + [(5000 + i, "hot " * 50, "a", None) for i in range(1500)]  # a third of all rows are equal
    got = shard_by_bytes(spark.createDataFrame(data, SCHEMA), shards=7).toPandas()
    assert len(got) == len(data)
    per_shard = got.groupby("shard")["size"].sum()
    assert len(per_shard) == 7 and per_shard.max() - per_shard.min() < 0.05 * per_shard.mean() + 1300
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])
    texts = {i: t for i, t, _, _ in data}
    assert all(c == zlib.crc32((texts[i] or "").encode()) for i, c in zip(got["doc_id"], got["text_crc32"]))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mix_sources(empty).count() == 0
    assert shard_by_bytes(empty).count() == 0


def test_repeated_ids_get_no_more_than_two_copies_each(spark):
    rows = [(i % 4, "word " * (1 + i % 7), f"s{i % 3}") for i in range(300)] + [(None, "word word", None)] * 5
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(table).toPandas()
    assert len(got) == len(rows) and got["copies"].between(0, 2).all()
