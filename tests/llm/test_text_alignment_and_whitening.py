"""Token alignment and whitening against brute force. All rows are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from tourspark.llm import jobs, whitening

FOLDER = os.environ.get("TOKENIZER_DIR", "")


def tokens_with_bytes(text):
    """Ids and byte ranges of a text under both tokenizers, from the libraries that the files are made for."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    from tourspark.llm.tokens import byte_letters
    library = tokens_with_bytes.__dict__.setdefault("library", Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json"))
    library.encode_special_tokens = True
    pieces = tokens_with_bytes.__dict__.setdefault("pieces", SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model"))
    byte_of = {c: b for b, c in enumerate(byte_letters())}

    def ranges(ids, spelled):
        found, at = [], 0
        for i, s in zip(ids, spelled):
            found.append((i, at, at + len(s)))
            at += len(s)
        return found, b"".join(spelled)

    a = library.encode(" " + text, add_special_tokens=False)
    b = pieces.encode(text)
    names = [pieces.id_to_piece(i) for i in b]
    both = [ranges(a.ids, [bytes(byte_of[c] for c in t) for t in a.tokens]),
            ranges(b, [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names)])]
    whole = (" " + text).encode()
    return [r for r, joined in both] if text and all(joined == whole for _, joined in both) else [[], []]


@pytest.mark.skipif(not os.path.exists(f"{FOLDER}/piece_bpe_32k.model"), reason="needs the tokenizer files")
def test_alignment_equals_brute_force(spark, tmp_path):
    r = random.Random(4)
    letters = ["e", "t", "a", "o", "n", " ", " ", "é", "ß", "日", "😀", "\n", ".", "7", "'s", "<|endoftext|>", "\t"]
    texts = ["".join(r.choices(letters, k=r.choice([1, 8, 60]))) for _ in range(150)]
    texts += [None, "", " ", "  two  spaces ", "<s>", "▁", "<0x41>", "a" * 3000, texts[0]]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, n_a int").write.parquet(f"{tmp_path}/documents.parquet")
    got = {x.doc_id: x for x in jobs.token_alignment(spark, str(tmp_path)).collect()}

    links, written = {}, {}
    for i, text, _ in rows:
        a, b = tokens_with_bytes(text or "")
        links[i] = [(x, y) for x, s, e in a for y, s2, e2 in b if s < e2 and s2 < e]
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [",".join(str(x) for x, s, e in a if low <= s and e <= cut) + "|" + ",".join(
            str(y) for y, s, e in b if low <= s and e <= cut) for low, cut in zip([0, *cuts], cuts)]
        written[i] = len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
    n_docs = Counter(pair for found in links.values() for pair in set(found))
    most = {}
    for (a, _), n in n_docs.items():
        most[a] = max(most.get(a, 0), n)
    for i, found in links.items():
        x = got[i]
        assert (x.n_a, x.n_b, x.n_groups, x.groups_sha256) == written[i], texts[i]
        assert (x.n_links, x.n_best, x.count_sum) == (
            len(found), sum(n_docs[p] == most[p[0]] for p in found), sum(n_docs[p] for p in found))


def test_whitening_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    vectors = rng.integers(-300, 300, (200, 6)) * np.array([5, 3, 3, 2, 1, 1])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(500, vectors[0].tolist(), 1), (501, None, 1), (502, [1, None, 1, 1, 1, 1], 1), (503, [1, 2], 1)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, component int")
    got = whitening.whiten(table, components=4).toPandas()
    values, axes = np.linalg.eigh(np.cov(vectors.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    white = (vectors - vectors.mean(axis=0)) @ axes / np.sqrt(values)
    assert len(got) == 4 * 201 and set(got["n"]) == {200} and got["identity_error"].max() < 1e-9
    total = vectors.sum(axis=0)
    for c in range(4):
        part = got[got["component"] == c + 1].set_index("vec_id")
        mine = part["whitened"].loc[list(range(200))].to_numpy()
        assert np.abs(np.abs(mine) - np.abs(white[:, c])).max() < 1e-8 and abs(abs(mine @ white[:, c]) / 200 - 1) < 1e-9
        assert np.allclose(part["explained"], values[c] / values.sum(), rtol=1e-10)
        assert part["deviation"].loc[list(range(200))].tolist() == ((200 * vectors - total) ** 2).sum(axis=1).tolist()
        assert part["whitened"].loc[500] == part["whitened"].loc[0]
    assert whitening.whiten(table.limit(0)).count() == 0
    assert whitening.whiten(table.where("vec_id in (0, 500)")).count() == 0  # equal vectors have no variance


@pytest.mark.parametrize("gap", [0.0, 1e-13, 1e-9, 1e-4])
def test_eigenvectors_of_clustered_values(gap):
    rng = np.random.default_rng(5)
    axes = np.linalg.qr(rng.normal(size=(12, 12)))[0]
    values = np.array([9, 5 * (1 + gap), 5, 5 * (1 - gap), 2, 1, 1, 1, 0.5, 0.1, 1e-3, 0])
    matrix = axes * values @ axes.T
    found, vectors = whitening.eigenvectors((matrix + matrix.T) / 2)
    assert np.allclose(found, values, atol=1e-14 * 9)
    assert np.abs(vectors.T @ vectors - np.eye(12)).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13
