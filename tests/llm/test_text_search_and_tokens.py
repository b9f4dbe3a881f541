"""Near-duplicates, vector search, BPE and quotations against brute force. All rows are made up for the tests."""

import gc
import json
import os
import random

import numpy as np
import pytest

from tourspark.llm import overlap
from tourspark.llm.nearest import nearest_vectors
from tourspark.llm.quotations import link_quotations
from tourspark.llm.tokens import WordEncoder, encode_texts
from tourspark.operators.graph import connected

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def groups_by_brute_force(docs, width, percent):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets, low = {i: shingles(t) for i, t in docs}, {i: i for i, _ in docs}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in docs:
        for a, b in linked:
            low[a] = low[b] = min(low[a], low[b])
    return {i: (len(sets[i]), low[i]) for i in sets}


@pytest.mark.parametrize("frequent", [2, 24])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(overlap, "FREQUENT", frequent)  # 2: nearly all shared shingles go through combinations
    monkeypatch.setattr(overlap, "GROUP_SHINGLES", 900)  # large groups are compared in blocks
    r = random.Random(3)
    word = lambda: "".join(r.choices("abcdefgh", k=4))
    notice, docs = [word() for _ in range(30)], []
    for _ in range(14):
        base = [word() for _ in range(r.choice([3, 12, 60, 150]))]
        for _ in range(r.choice([1, 2, 12])):
            copy = [word() if r.random() < 0.01 else w for w in base]
            docs.append(" ".join(copy if r.random() < 0.7 else notice + copy))
    docs += [None, "", " \n", "one", "ONE", "two words", "É é", "é É"] + docs[:3]
    docs = list(enumerate(docs))
    table = spark.createDataFrame([(i, t, 7) for i, t in docs], "doc_id long, text string, n int")
    got = {x.doc_id: (x.n_shingles, x.component_id) for x in overlap.similar_texts(table, 4, 85).collect()}
    assert got == groups_by_brute_force(docs, 4, 85)


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(200, i) for i in range(201, 260)] + [(5, 5), (259, 300)]
    got = {r.node: r.component for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 200 for i in range(200, 260)}, 300: 200}


def test_nearest_vectors_equal_brute_force(spark):
    r = np.random.default_rng(2)
    vectors = [(i, r.integers(-9, 9, 6).tolist(), "x") for i in range(300)]
    vectors += [(300, vectors[0][1], "x"), (301, None, "x"), (302, [1, None, 1, 1, 1, 1], "x"), (303, [1, 2], "x"), (320, [0] * 6, "x"),
                (340, [], "x"), (341, [], "x"), (360, [10 ** 6, -10 ** 6, 0, 0, 0, 1], "x")]
    table = spark.createDataFrame(vectors, "vec_id long, vector array<long>, score string")
    got = nearest_vectors(table, table.where("vec_id % 20 == 0"), k=7).toPandas()
    usable = {i: v for i, v, _ in vectors if v and None not in v and len(v) == 6}
    for query in [i for i in usable if i % 20 == 0]:
        scores = sorted((-int(np.dot(usable[query], v)), i) for i, v in usable.items() if i != query)[:7]
        found = got[got["query_id"] == query].sort_values("rank")
        assert [(-s, i) for s, i in zip(found["score"], found["vec_id"])] == scores
    assert got[got["query_id"] == 340][["rank", "vec_id", "score"]].to_numpy().tolist() == [[1, 341, 0]]
    assert nearest_vectors(table.limit(0), table).count() == 0


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer file")
def test_tokens_equal_the_library_and_decode(spark):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(TOKENIZER)
    r = random.Random(4)
    vocabulary = [t.replace("</w>", "") for t in list(library.get_vocab())[::7]]
    texts = ["".join(r.choices(vocabulary, k=3)) + r.choice([" ", "'s ", " "]) + "".join(r.choices("etaonrish", k=9)) for _ in range(4000)]
    texts += [None, "", " \n", "I'm <|endoftext|>the <|ENDOFTEXT|> É é ΣAΣ", "a\x1cb", "aaaa" * 300]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    got = {x.doc_id: x for x in encode_texts(table, TOKENIZER).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids, text
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer file")
def test_encoder_forgets_without_changing_results(monkeypatch):
    from tourspark.llm import tokens
    monkeypatch.setattr(tokens, "REMEMBERED_CHUNKS", 3)
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = WordEncoder(json.load(file))
    first = encoder.encode(["one two three", "four five"])
    assert encoder.encode(["six seven"]) and encoder.encode(["one two three", "four five"]) == first


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer file")
def test_workers_keep_no_encoder_after_their_task(spark):
    assert encode_texts(spark.createDataFrame([(1, "one two")], "doc_id long, text string").repartition(4), TOKENIZER).count() == 1

    def held(batches):
        for batch in batches:
            yield batch[["id"]].head(1) * 0 + sum(type(o).__name__ == "WordEncoder" for o in gc.get_objects())

    assert {r.id for r in spark.range(0, 64, 1, 16).mapInPandas(held, "id long").collect()} == {0}


def test_quotations_build_conversations(spark):
    mails = [
        (1, "Shall we meet?"), (2, "Yes.\nAnn wrote:\n> shall  we MEET?"), (3, "Fine.\n> Yes.\n>> Shall we meet?"),
        (4, "Other topic"), (5, "Yes.\n> Other topic"), (6, "Good.\n> Yes.\n> > Other topic"),
        (7, "Late reply\n> a lost mail\n>> Other topic"), (8, None), (9, ""), (10, "Hi\n> never sent"), (4, "Other topic"), (None, "x")]
    table = spark.createDataFrame([(i, t, 0) for i, t in mails], "message_id long, text string, depth int")
    got = {r.message_id: (r.conversation_id, r.depth, r.parent_id, r.text) for r in link_quotations(table).collect()}
    assert got == {
        1: (1, 0, None, "Shall we meet?"), 2: (1, 1, 1, "Yes."), 3: (1, 2, 2, "Fine."), 4: (4, 0, None, "Other topic"),
        5: (4, 1, 4, "Yes."), 6: (4, 2, 5, "Good."), 7: (4, 1, 4, "Late reply"), 8: (8, 0, None, ""), 9: (9, 0, None, ""),
        10: (10, 0, None, "Hi")}
    assert link_quotations(table.limit(0)).count() == 0


def test_every_quoted_passage_can_name_the_parent(spark):
    mails = [
        (1, "Shall we meet?"), (2, "Yes.\n> Shall we meet?"), (3, "Other topic"), (4, "Yes.\n> Other topic"),
        (5, "Second one counts\n> edited away\nand\n> Shall we meet?"),
        (6, "Only the oldest is left\n> lost\n>> lost too\n>>> Other topic"),
        (7, "Told apart by what it answers\n> lost\n>> lost too\nand\n> Yes.\n>> Other topic"),
        (8, "Lowest level first\n>> Shall we meet?\n> Other topic"),
    ]
    table = spark.createDataFrame(mails, "message_id long, text string")
    got = {r.message_id: (r.conversation_id, r.parent_id) for r in link_quotations(table).collect()}
    assert got == {1: (1, None), 2: (1, 1), 3: (3, None), 4: (3, 3), 5: (1, 1), 6: (3, 3), 7: (3, 4), 8: (3, 3)}


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer file")
def test_words_of_any_length_equal_the_library():
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(TOKENIZER)
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = WordEncoder(json.load(file))
    r = random.Random(9)
    texts = ["".join(r.choices("etaonrish", k=20_000)), "a" * 20_000, "".join(chr(r.randrange(0x4E00, 0x9FA5)) for _ in range(5000))]
    for text, (ids, _) in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_empty_vectors_meet_only_each_other(spark):
    table = spark.createDataFrame([(1, []), (2, []), (20, []), (40, [3, 4]), (3, [1, 1])], "vec_id long, vector array<long>")
    got = nearest_vectors(table, table.where("vec_id % 20 == 0"), k=7)
    assert sorted(map(tuple, got.collect())) == [(20, 1, 1, 0), (20, 2, 2, 0), (40, 1, 3, 7)]
