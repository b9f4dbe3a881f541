"""BPE encoding and decoding of texts by walking a trie of their distinct words.

In byte pair encoding every prefix of a word has one possible last token: the one that
stays apart from the token before it when the merge rules run over both. So the tokens
of a prefix follow from those of a shorter one. Distinct words in sorted order are a
depth-first walk of their trie: each word takes over the states of the prefix that it
shares with the word before and works out only the rest.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator, Sequence
from struct import pack

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

SPACE = regex.compile(r"\s+")
# Distinct pieces between white space that a task remembers before it forgets the rarer ones.
REMEMBERED_CHUNKS = 150_000
# Pairs of tokens of which it remembers whether they merge.
REMEMBERED_PAIRS = 1_000_000
# Texts that are split and encoded together.
BATCH_ROWS = 500


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordEncoder:
    """Encoder for tokenizer files of the kind BPE with a word-end suffix, byte letters and one split pattern."""

    def __init__(self, spec: dict):
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids = dict(model["vocab"])
        merges = [(self.ids[a], self.ids[b], self.ids[a + b]) for a, b in model["merges"]]
        self.ranks = {(a, b): rank for rank, (a, b, _) in enumerate(merges)}
        # How each token came about: the rule's rank and the two parts.
        self.made_by = {made: (rank, a, b) for rank, (a, b, made) in enumerate(merges)}
        self.letters = byte_letters()
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.spaced = {i: " " + t for t, i in [*self.ids.items(), *self.special.items()]}
        self.longest = max(map(len, self.ids))
        self.apart: dict[tuple[int, int], bool] = {}
        self.known: dict[str, tuple[bytes, str]] = {}

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether the merge rules leave two tokens apart that stand side by side.

        Takes both apart again, the latest merge first. At every stage the two parts that face
        each other could have merged; if that rule came before the merge undone last, it did.
        """
        undone = len(self.ranks), 0
        while True:
            # Of equal rules the one further left is applied first.
            if (self.ranks.get((left, right), len(self.ranks)), 0) < undone:
                return False
            left_rule, right_rule = self.made_by.get(left), self.made_by.get(right)
            if left_rule is None and right_rule is None:
                return True
            if right_rule is None or left_rule is not None and left_rule[0] > right_rule[0]:
                undone, left = (left_rule[0], 0), left_rule[2]
            else:
                undone, right = (right_rule[0], 1), right_rule[1]

    def resolve(self, word: str, end: int, suffix: str, states: list[tuple[int, int] | None]) -> tuple[int, int]:
        """The last token of a prefix and where it starts, from those of shorter prefixes, worked out when first needed."""
        ids, apart = self.ids, self.apart
        waiting = [(end, suffix)]
        while True:
            end, suffix = waiting[-1]
            for start in range(max(0, end - self.longest), end):
                token = ids.get(word[start:end] + suffix)
                if token is None:
                    continue
                if start:
                    before = states[start]
                    if before is None:
                        waiting.append((start, ""))
                        break
                    pair = before[0], token
                    if pair not in apart:
                        apart[pair] = self.stay_apart(*pair)
                    if not apart[pair]:
                        continue
                waiting.pop()
                if not waiting:
                    return token, start
                states[end] = token, start
                break
            else:
                raise ValueError(f"no token ends {word[:end]!r}")

    def encode_words(self, words: list[str]) -> dict[str, list[int]]:
        """Token ids of distinct words, given in byte letters."""
        if len(self.apart) > REMEMBERED_PAIRS:
            self.apart.clear()
        found, before = {}, ""
        # The last token and its start for each prefix of the word at hand, by length.
        states: list[tuple[int, int] | None] = [None]
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del states[shared + 1:]
            states += [None] * (len(word) - len(states))
            token, start = self.resolve(word, len(word), self.end, states)
            tokens = [token]
            while start:
                token, start = states[start]
                tokens.append(token)
            tokens.reverse()
            found[word], before = tokens, word
        return found

    def split(self, chunk: str) -> list[str]:
        """The words and special tokens of a piece of text without white space, in order."""
        pieces = self.specials.split(chunk) if self.specials and "<" in chunk else [chunk]
        found: list[str] = []
        for i, piece in enumerate(pieces):
            if i % 2:
                found.append(piece)
                continue
            if not piece.isascii():
                piece = unicodedata.normalize("NFC", piece)
            # Letter by letter: a sigma at the end of a word has no form of its own here.
            lower = "".join(c.lower() for c in piece) if "Σ" in piece else piece.lower()
            found += self.words.findall(lower)
        return found

    def learn(self, chunks: set[str]) -> None:
        """Encode chunks that no text had before."""
        # Most chunks are one plain word.
        plain = {c: c.lower() for c in chunks if c.isascii() and c.isalpha()}
        split = {c: self.split(c) for c in chunks if c not in plain}
        spelled = {w: "".join([self.letters[b] for b in w.encode()]) for words in split.values() for w in words
                   if w not in self.special}
        tokens = self.encode_words(list({*plain.values(), *spelled.values()}))
        for chunk, word in plain.items():
            self.known[chunk] = self.packed(tokens[word])
        for chunk, words in split.items():
            self.known[chunk] = self.packed([i for w in words for i in (
                tokens[spelled[w]] if w in spelled else (self.special[w],))])

    def packed(self, ids: Sequence[int]) -> tuple[bytes, str]:
        return pack(f"<{len(ids)}I", *ids), "".join([self.spaced[i] for i in ids])

    def encode(self, texts: list[str]) -> list[tuple[bytes, str]]:
        """Ids (little-endian 32-bit) and decoded text of each text."""
        # Words never reach over white space. Python also splits at four control characters that are none.
        split = [SPACE.split(t) if any(c in t for c in "\x1c\x1d\x1e\x1f") else t.split() for t in texts]
        chunks = set().union(*split)
        new = chunks - self.known.keys()
        if len(self.known) + len(new) > REMEMBERED_CHUNKS:
            # What these texts share with earlier ones are mostly common words, which come again.
            self.known = {c: self.known[c] for c in chunks - new}
        self.learn(new)
        out = []
        for own in split:
            parts = [self.known[c] for c in own]
            out.append((b"".join([p[0] for p in parts]), "".join([p[1] for p in parts])[1:]))
        return out


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every text and the text decoded from them.

    Takes doc_id and text; returns doc_id, n_tokens, ids (little-endian unsigned 32-bit
    integers) and decoded, one row per input row. The tokenizer file is read on the driver.
    Null and empty texts have no tokens and decode to an empty text. Repeated rows give
    repeated rows, an empty table an empty result. Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers outlive their tasks, so what a task has learned goes with it: other steps need the memory.
        encoder = WordEncoder(json.loads(spec.value))
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                rows = batch.slice(at, BATCH_ROWS)
                ids, decoded = zip(*encoder.encode([t or "" for t in rows.column("text").to_pylist()]))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column("doc_id"), "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                    "ids": pa.array(ids, pa.binary()), "decoded": pa.array(decoded, pa.string())})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, n_tokens long, ids binary, decoded string")
