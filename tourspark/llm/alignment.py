"""Lining up the tokens of two tokenizers over the same texts.

Both tokenizers cut the bytes of a text, at different places. All tokens are sorted by
where they start; wherever a token starts at or beyond the furthest end so far, both have
cut, and a new group begins. Within a group every pair of tokens that share bytes is
linked. How many documents link two token ids tells which token of one vocabulary stands
for which of the other.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tourspark.llm.store import keep
from tourspark.llm.tokens import byte_letters

# Bytes of text that a task encodes and aligns at once; a longer text goes alone.
SLICE_BYTES = 500_000
# Most id pairs that are sent to every task.
SHARED_PAIRS = 500_000

# How a byte-level tokenizer splits a text into pieces that are encoded apart.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ALIGNED = "row long, doc_id {id}, n_a long, n_b long, n_groups long, groups string, links array<struct<a:int,b:int,n:int>>"


def coalesce(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The group of each interval: a group ends where no interval reaches over to the next start."""
    order = np.lexsort((starts,))
    reached = np.maximum.accumulate(ends[order])
    begins = np.ones(len(order), np.int64)
    begins[1:] = starts[order][1:] >= reached[:-1]
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(begins) - 1
    return groups


def overlaps(a_starts: np.ndarray, a_ends: np.ndarray, b_starts: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (a, b) of all intervals that share a byte; the intervals of each side follow one another."""
    first, last = np.searchsorted(b_ends, a_starts, "right"), np.searchsorted(b_starts, a_ends, "left")
    n = last - first
    a = np.repeat(np.arange(len(n)), n)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)


Encoder = Callable[[str], Sequence[int]]


@lru_cache(maxsize=2)
def byte_level(file: bytes) -> tuple[Encoder, list[bytes]]:
    """Encoder of a text, and the bytes of each id, of a byte-level BPE file; special tokens in a text are plain text."""
    model = json.loads(file)["model"]
    ids = model["vocab"]
    made = [ids["".join(merge)] for merge in model["merges"]]
    if made != sorted(made):
        raise ValueError("the ids of this vocabulary don't follow its merge rules")
    byte_of = {letter: b for b, letter in enumerate(byte_letters())}
    spelled = {bytes(byte_of[c] for c in token): i for token, i in ids.items()}
    encoding = tiktoken.Encoding("byte-level", pat_str=PIECES, mergeable_ranks=spelled, special_tokens={})
    return partial(encoding.encode_to_numpy, disallowed_special=()), sorted(spelled, key=spelled.get)


@lru_cache(maxsize=2)
def word_pieces(file: bytes) -> tuple[Encoder, list[bytes]]:
    """Encoder of a text, and the bytes of each id, of a piece model, which puts a space before each text."""
    model = SentencePieceProcessor(model_proto=file)
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    return model.encode, [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
                          for i, p in enumerate(pieces)]


def _slices(texts: list[str | None]) -> Iterator[slice]:
    begin, held = 0, 0
    for at, text in enumerate(texts):
        held += len(text or "")
        if held >= SLICE_BYTES:
            yield slice(begin, at + 1)
            begin, held = at + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))


@lru_cache(maxsize=2)
def _digits(n_ids: int) -> np.ndarray:
    """Every id in decimal with each of the signs that may follow it, in rows padded with zero bytes."""
    written = np.char.add(np.arange(n_ids).astype("S")[:, None], np.array([b",", b"|", b";", b""])).ravel()
    return written.view(np.uint8).reshape(len(written), -1)


def written_groups(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, text_of_group: np.ndarray,
                   n_texts: int, n_ids: int) -> pa.Array:
    """Groups as text: ``a1,a2|b1;a3|b2,b3`` with the ids of both sides in order."""
    n_a, n_b = (np.bincount(g, minlength=len(text_of_group)) for g in (group_a, group_b))
    place_a = np.arange(len(a)) + (np.cumsum(n_b) - n_b)[group_a]
    place_b = np.arange(len(b)) + np.cumsum(n_a)[group_b]
    ids, sign = np.empty(len(a) + len(b), np.int64), np.zeros(len(a) + len(b), np.int64)
    ids[place_a], ids[place_b] = a, b
    sign[np.cumsum(n_a + n_b) - n_b - 1] = 1
    is_last = np.append(text_of_group[1:] != text_of_group[:-1], True)[:len(text_of_group)]
    sign[np.cumsum(n_a + n_b) - 1] = np.where(is_last, 3, 2)
    digits = _digits(n_ids)[ids * 4 + sign]
    lengths = np.bincount(np.repeat(text_of_group, n_a + n_b), np.count_nonzero(digits, axis=1), n_texts)
    ends = np.r_[0, np.cumsum(lengths)].astype(np.int32)
    return pa.StringArray.from_buffers(n_texts, pa.py_buffer(ends), pa.py_buffer(digits[digits > 0].tobytes()))


def align_texts(texts: list[str | None], first: tuple[Encoder, list[bytes]],
                second: tuple[Encoder, list[bytes]]) -> dict[str, pa.Array]:
    """Groups and links of texts under two tokenizers, each given as an encoder and the bytes of its ids."""
    (encode_a, bytes_a), (encode_b, bytes_b) = first, second
    lengths_a, lengths_b = (np.array([len(s) for s in spelled]) for spelled in (bytes_a, bytes_b))
    a_ids, b_ids = [], []
    for text in texts:
        # Byte-level tokens hold every byte; pieces may not.
        b = encode_b(text) if text else []
        if text and b"".join(map(bytes_b.__getitem__, b)) == (" " + text).encode():
            a_ids.append(encode_a(" " + text))
            b_ids.append(b)
        else:
            a_ids.append([])
            b_ids.append([])
    n_a, n_b = np.array([len(x) for x in a_ids], np.int64), np.array([len(x) for x in b_ids], np.int64)
    # The texts lie one after the other, so that all are aligned in one go.
    a, b = (np.concatenate([np.asarray(x, np.int64) for x in ids]) for ids in (a_ids, b_ids))
    a_ends, b_ends = np.cumsum(lengths_a[a]), np.cumsum(lengths_b[b])
    a_starts, b_starts = a_ends - lengths_a[a], b_ends - lengths_b[b]
    group = coalesce(np.r_[a_starts, b_starts], np.r_[a_ends, b_ends])
    group_a, group_b = group[:len(a)], group[len(a):]
    text_of_a = np.repeat(np.arange(len(texts)), n_a)
    text_of_group = text_of_a[np.flatnonzero(np.diff(group_a, prepend=-1))]

    at_a, at_b = overlaps(a_starts, a_ends, b_starts, b_ends)
    pairs, n_links = np.unique((text_of_a[at_a] * len(bytes_a) + a[at_a]) * len(bytes_b) + b[at_b], return_counts=True)
    links = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (
        pairs // len(bytes_b) % len(bytes_a), pairs % len(bytes_b), n_links)], ["a", "b", "n"])
    per_text = lambda owner: np.bincount(owner, minlength=len(texts))
    ends = np.r_[0, np.cumsum(per_text(pairs // (len(bytes_a) * len(bytes_b))))].astype(np.int32)
    return {"n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(per_text(text_of_group)),
            "groups": written_groups(a, b, group_a, group_b, text_of_group, len(texts),
                                      max(len(bytes_a), len(bytes_b))),
            "links": pa.ListArray.from_arrays(pa.array(ends), links)}


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Aligned tokens of every text: (row, doc_id, n_a, n_b, n_groups, groups, links), one row per input row.

    Takes doc_id and text. A space before each text goes to both tokenizers. ``groups`` names in
    order the ids of both sides between common cuts, as in ``a1,a2|b1;a3|b2,b3``; ``links`` the id pairs that
    share bytes, with the number of places ``n``. Both tokenizer files are read on the driver. Null and empty texts, and
    those that a tokenizer doesn't keep byte for byte, have no tokens.
    Repeated rows give repeated rows; an empty table gives an empty result. Other columns are ignored.
    ``row`` tells rows apart once the result is written.
    """
    files = docs.sparkSession.sparkContext.broadcast((Path(byte_level_file).read_bytes(), Path(piece_file).read_bytes()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = byte_level(files.value[0]), word_pieces(files.value[1])
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for some in _slices(texts):
                aligned = align_texts(texts[some], *both)
                ids = {c: batch.column(c)[some.start:some.stop] for c in ("row", "doc_id")}
                yield pa.RecordBatch.from_pydict({**ids, **aligned})

    schema = ALIGNED.format(id=docs.schema["doc_id"].dataType.simpleString())
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return rows.mapInArrow(run, schema)


def linked_ids(aligned: DataFrame) -> DataFrame:
    """Every linked id pair of aligned texts: (a, b, n_docs, is_best), where no other b has more documents with a."""
    pairs = keep(aligned.select(F.explode("links").alias("l")).groupBy("l.a", "l.b").agg(
        F.count(F.lit(1)).alias("n_docs")), "linked-ids")
    most = pairs.groupBy("a").agg(F.max("n_docs").alias("most"))
    return keep(pairs.join(most, "a").select("a", "b", "n_docs", (F.col("n_docs") == F.col("most")).alias("is_best")), "linked-ids")


def link_counts(aligned: DataFrame) -> DataFrame:
    """How well the links of each row are backed by the corpus: (row, n_links, n_best, count_sum).

    Takes written rows with ``row`` and ``links``.
    ``n_best`` counts the links to the id that most documents link, ``count_sum`` adds up the documents of
    all links. Rows without links are left out. Pairs of many documents are sent to every task, and
    there can't be more than ``SHARED_PAIRS`` of them; only rare pairs are shuffled, so no pair can
    fill a task.
    """
    pairs = linked_ids(aligned)
    n_pairs, total = pairs.agg(F.count(F.lit(1)), F.sum("n_docs")).first()
    common = F.col("n_docs") >= (total / SHARED_PAIRS if n_pairs > SHARED_PAIRS else 0)
    links = aligned.select("row", F.explode("links").alias("l")).select("row", "l.a", "l.b", "l.n")
    shared = F.broadcast(pairs.where(common))
    backed = links.join(shared, ["a", "b"])
    if n_pairs > SHARED_PAIRS:
        rare = links.join(shared, ["a", "b"], "left_anti").join(pairs.where(~common), ["a", "b"])
        backed = backed.unionByName(rare)
    return backed.groupBy("row").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("is_best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("n_docs")).alias("count_sum"))
