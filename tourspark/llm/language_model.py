"""Scoring texts with a hashed maximum-entropy language model.

The next word is predicted in three steps: its class, its group within the class, and the word
within the group. Class and group come from softmax functions over hashed features of the two
words before: each word, and both together. So a step costs 32 sums, however many words there
are. The word within its group follows its count in the corpus. Frequent words are groups of
their own; others share one with words of the same ending.

All counts cover the whole corpus. The weights start from the groups' shares and learn from
every word of every training text: tasks update a copy each, and their updates are averaged.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourspark.llm.store import keep

CLASSES = 32  # and as many groups in each
OWN_GROUP = 512  # words that are groups of their own; the end of a text is the first
ROW_BITS = 15
ROWS = CLASSES + 1 + (1 << ROW_BITS)  # hashed features, each with a weight per class
ENDING = 3  # bytes by which other words are grouped
# Words that every task knows; rarer ones are counted by joins.
SHARED_WORDS = 200_000
# Training texts are dealt into rounds; each starts from the weights averaged after the one before.
ROUNDS = 2
# Places per gradient step: few at first, then a share of those learned so far.
FIRST_PLACES, STEP_PLACES = 64, 2048
SPEED = 0.1
# Tokens held at once, and distinct words that a worker remembers before it starts anew.
SLICE_TOKENS = 200_000
REMEMBERED_WORDS = 400_000
SMOOTH = 0.1
END = b""


def group_of(word: bytes) -> int:
    """The group of a word that has none of its own."""
    return OWN_GROUP + zlib.crc32(word[-ENDING:]) % (CLASSES * CLASSES - OWN_GROUP)


def tokens_of(text: bytes | None) -> list[bytes]:
    """Words, with the letters A to Z in lower case, and the end of the text."""
    return [*(text or b"").lower().split(), END]


class Codes(dict):
    """What a model needs of each word in one number: a 32-bit hash, 10 bits of group, and its place among the shared words."""

    def __init__(self, shared: list[bytes], groups: np.ndarray):
        super().__init__()
        self.shared = {w: (place << 42) | (int(group) << 32) | zlib.crc32(w) for place, (w, group) in enumerate(zip(shared, groups), 1)}
        self.update(self.shared)

    def __missing__(self, word: bytes) -> int:
        if len(self) > len(self.shared) + REMEMBERED_WORDS:
            self.clear()
            self.update(self.shared)
        code = self[word] = (group_of(word) << 32) | zlib.crc32(word)
        return code


@dataclass
class Slice:
    """Tokens of some texts, one after the other."""

    first: int
    last: int
    words: list[bytes]
    codes: np.ndarray
    text: np.ndarray  # which text each token belongs to


def slices(texts: pa.Array, codes: Codes) -> Iterator[Slice]:
    words, sizes, first = [], [], 0
    for at, text in enumerate(texts.cast(pa.binary()).to_pylist(), 1):
        tokens = tokens_of(text)
        words += tokens
        sizes.append(len(tokens))
        if len(words) >= SLICE_TOKENS or at == len(texts):
            found = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
            yield Slice(first, at, words, found, np.repeat(np.arange(len(sizes)), sizes))
            words, sizes, first = [], [], at


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def features(part: Slice) -> np.ndarray:
    """Hashes of the word before each token, the one before that, and both together (tokens x 3)."""
    word = (part.codes & 0xFFFFFFFF).astype(np.uint64)
    before = np.empty((2, len(word)), np.uint64)
    for back in (1, 2):
        before[back - 1, back:] = word[:-back]
        begins = np.ones(len(word), bool)
        begins[back:] = part.text[back:] != part.text[:-back]
        before[back - 1, begins] = np.uint64(1 << 32)
    one, two = _mixed(before[0] + np.uint64(1 << 33)), _mixed(before[1] + np.uint64(1 << 34))
    return np.stack([one, two, _mixed(one ^ (two >> np.uint64(7)))], axis=1)


def rows_for(hashes: np.ndarray, within: np.ndarray | int) -> np.ndarray:
    """Weight rows of the features in a softmax: 0 chooses the class, class + 1 the group within it."""
    salt = np.asarray(within, np.uint64)[..., None] * np.uint64(0xD6E8FEB86659FD93)
    rows = np.empty((len(hashes), hashes.shape[1] + 1), np.int64)
    rows[:, 0] = within  # what doesn't depend on the words before
    rows[:, 1:] = (((hashes + salt) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - ROW_BITS)) + np.uint64(CLASSES + 1)
    return rows


def shares(weights: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums of some weight rows, their exponentials, and for each place the total of these, which a softmax divides by."""
    sums = weights.take(rows[:, 0], axis=0)
    for column in rows.T[1:]:
        sums += weights.take(column, axis=0)
    np.clip(sums, -40, 40, out=sums)
    powers = np.exp(sums)
    return sums, powers, powers @ np.ones(CLASSES, np.float32)


def first_weights(groups: np.ndarray) -> np.ndarray:
    """Weights that give each class and group its share of the corpus, whatever comes before."""
    weights = np.zeros((ROWS, CLASSES), np.float32)
    counts = groups.reshape(CLASSES, CLASSES) + SMOOTH
    weights[0] = np.log(counts.sum(axis=1) / counts.sum())
    weights[1:CLASSES + 1] = np.log(counts / counts.sum(axis=1, keepdims=True))
    return weights


def _sums(error: np.ndarray, places: np.ndarray, begins: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Sums of the errors at runs of places. Most runs have one or two, for which reduceat is slow."""
    sums = error.take(places[begins], axis=0)
    two, more = np.flatnonzero(times == 2), times > 2
    sums[two] += error.take(places[begins[two] + 1], axis=0)
    sums[more] = np.add.reduceat(error.take(places[np.repeat(more, times)], axis=0), np.cumsum(times[more]) - times[more], axis=0)
    return sums


def learn(weights: np.ndarray, speed: np.ndarray, seen: np.ndarray, hashes: np.ndarray, groups: np.ndarray) -> None:
    """One gradient step on some places, for the choice of the class and of the group within it."""
    for within, chosen in ((np.zeros(len(groups), np.int64), groups // CLASSES), (groups // CLASSES + 1, groups % CLASSES)):
        rows = rows_for(hashes, within)
        _, error, total = shares(weights, rows)
        error /= total[:, None]
        error[np.arange(len(chosen)), chosen] -= 1
        # The first rows hold the groups' shares, which are counted, not learned. Row numbers of 16 bits sort fastest.
        hashed = rows[:, 1:].astype(np.uint16).ravel()
        order = np.argsort(hashed, kind="stable")
        ranked = hashed[order]
        begins = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
        touched, times = ranked[begins].astype(np.int64), np.diff(begins, append=len(ranked))
        slope = _sums(error, order // hashes.shape[1], begins, times)
        speed[touched] += (slope ** 2).mean(axis=1)
        slope *= SPEED
        slope /= np.sqrt(speed[touched] + 1)[:, None]
        weights[touched] -= slope
        seen[touched] += times


def text_scores(weights: np.ndarray, part: Slice) -> np.ndarray:
    """Natural logarithm of the probability of every token's class and group."""
    hashes, groups = features(part), part.codes >> 32 & (CLASSES * CLASSES - 1)
    found = np.zeros(len(groups))
    for at in range(0, len(groups), STEP_PLACES):
        h, g = hashes[at:at + STEP_PLACES], groups[at:at + STEP_PLACES]
        for within, chosen in ((0, g // CLASSES), (g // CLASSES + 1, g % CLASSES)):
            sums, _, total = shares(weights, rows_for(h, within))
            found[at:at + STEP_PLACES] += sums[np.arange(len(g)), chosen] - np.log(total)
    return found


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs: (word, n, n_train), the end of a text as the empty word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides: tuple[dict[bytes, int], dict[bytes, int]] = ({}, {})

        def found() -> Iterator[pa.RecordBatch]:
            for learned, side in enumerate(sides):
                if side:
                    n = pa.array(side.values(), pa.int64())
                    yield pa.RecordBatch.from_pydict({"word": pa.array(side, pa.binary()), "n": n,
                                                      "n_train": n if learned else pa.array(np.zeros(len(side), np.int64))})
                side.clear()

        for batch in batches:
            for text, train in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("train").to_pylist()):
                side = sides[bool(train)]
                get = side.get
                for word in tokens_of(text):
                    side[word] = get(word, 0) + 1
                if len(side) > REMEMBERED_WORDS:
                    yield from found()
        yield from found()

    counts = texts.select("text", "train").mapInArrow(run, "word binary, n long, n_train long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_train").alias("n_train"))


def frequent_words(counts: DataFrame, most: int) -> DataFrame:
    """All words above the lowest frequency that at most ``most`` words reach, in steps of a tenth."""
    step = F.floor(F.log("n") * 10)
    limit, total = None, 0
    for r in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():  # a few hundred steps at most
        total += r["count"]
        if total > most:
            break
        limit = r.step
    return counts.where(step >= limit) if limit is not None else counts.limit(0)


def train(texts: DataFrame, weights: np.ndarray, codes) -> np.ndarray:
    """Weights after learning from the texts marked ``train``; ``codes`` is the broadcast list of shared words."""
    spark = texts.sparkSession
    for turn in range(ROUNDS):
        now = spark.sparkContext.broadcast(weights)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, speed, seen = now.value.copy(), np.zeros(ROWS, np.float32), np.zeros(ROWS, np.float32)
            known, learned = Codes(*codes.value), 0
            for batch in batches:
                for part in slices(batch.column("text"), known):
                    hashes, groups, at = features(part), part.codes >> 32 & (CLASSES * CLASSES - 1), 0
                    while at < len(groups):
                        end = at + min(max(FIRST_PLACES, learned // 16), STEP_PLACES)
                        learn(own, speed, seen, hashes[at:end], groups[at:end])
                        learned += len(groups[at:end])
                        at = end
            touched = np.flatnonzero(seen)
            moved = (own[touched] - now.value[touched]) * seen[touched, None]
            for at in range(0, len(touched), 1024):
                rows = touched[at:at + 1024]
                yield pa.RecordBatch.from_pydict({"row": pa.array(rows.astype(np.int32)), "seen": pa.array(seen[rows].astype(float)),
                                                  "moved": pa.array([m.tobytes() for m in moved[at:at + 1024]], pa.binary())})

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Updates of a row stream past and are summed at once.
            total, times = {}, {}
            for batch in batches:
                for row, seen, moved in zip(*(batch.column(c).to_pylist() for c in ("row", "seen", "moved"))):
                    total[row] = total.get(row, 0) + np.frombuffer(moved, np.float32).astype(float)
                    times[row] = times.get(row, 0) + seen
            yield pa.RecordBatch.from_pydict({"row": pa.array(total, pa.int32()), "moved": pa.array(
                [(total[r] / times[r]).astype(np.float32).tobytes() for r in total], pa.binary())})

        dealt = texts.where(F.col("train") & (F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == turn))
        updates = dealt.select("text").mapInArrow(run, "row int, seen double, moved binary")
        for r in updates.repartition("row").mapInArrow(add, "row int, moved binary").collect():  # at most ROWS rows
            weights[r.row] += np.frombuffer(r.moved, np.float32)
    return weights


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text: (doc_id, n_tokens, n_known, train_tokens, base_score, score), one row per input row.

    Takes doc_id, text and ``train``, which marks the texts to learn from. A text's tokens are its words and its end.
    ``base_score`` takes words for independent, by their smoothed share of all training tokens; ``score`` is
    the model's.  ``n_known`` counts tokens that training texts have.  Null and empty texts have one token, their
    end. Repeated rows count as often as they occur; an empty table gives an empty result.  Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.coalesce("train", F.lit(False)).alias("train"))
    counts = keep(count_words(texts), "word-counts")
    shared = frequent_words(counts, SHARED_WORDS).orderBy(F.length("word") > 0, F.desc("n"), "word").toArrow()
    words, n_train = shared.column("word").to_pylist(), shared.column("n_train").to_numpy()
    if END not in words:  # also where few texts have very many words
        ends = counts.where(F.length("word") == 0).first()
        words, n_train = [END, *words], np.r_[ends.n_train if ends else 0, n_train]
    groups = np.array([i if i < OWN_GROUP else group_of(w) for i, w in enumerate(words)])

    # Words and tokens per group: shared words here, all others in the table.
    own = spark.createDataFrame([(w,) for w in words[:OWN_GROUP]], "word binary")
    ending = F.substring("word", -ENDING, ENDING)
    rest = (counts.where("n_train > 0").join(F.broadcast(own), "word", "left_anti")
            .groupBy((OWN_GROUP + F.crc32(ending) % (CLASSES * CLASSES - OWN_GROUP)).alias("group_no"))
            .agg(F.count(F.lit(1)).alias("words"), F.sum("n_train").alias("tokens")).collect())
    sizes, kinds = np.zeros(CLASSES * CLASSES), np.zeros(CLASSES * CLASSES)
    first = min(len(words), OWN_GROUP)
    sizes[:first], kinds[:first] = n_train[:first], n_train[:first] > 0
    for r in rest:
        sizes[r.group_no], kinds[r.group_no] = r.tokens, r.words
    total, distinct = sizes.sum(), kinds.sum()
    base = lambda n: np.log10((n + SMOOTH) / (total + SMOOTH * (distinct + 1)))
    # A group of one word has no others to choose from.
    within = np.where(np.arange(CLASSES * CLASSES) < first, 0.0, np.log10(sizes + SMOOTH * (kinds + 1)))
    in_group = np.where(np.arange(len(words)) < first, 0.0, np.log10(n_train + SMOOTH) - within[groups])

    codes = spark.sparkContext.broadcast((words, groups))
    model = spark.sparkContext.broadcast((
        train(texts, first_weights(sizes), codes), np.r_[0, base(n_train)], np.r_[0, in_group], np.r_[0, n_train > 0], within))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Codes(*codes.value)
        weights, base_of, in_group_of, is_known, within = model.value
        for batch in batches:
            for part in slices(batch.column("text"), known):
                place, n = part.codes >> 42, part.last - part.first
                add = lambda values: np.bincount(part.text, values, n)
                rare = np.flatnonzero(place == 0)
                less = np.zeros(len(place))
                less[rare] = within[part.codes[rare] >> 32 & (CLASSES * CLASSES - 1)]
                ends = np.r_[0, np.cumsum(np.bincount(part.text[rare], minlength=n))].astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    **{c: batch.column(c)[part.first:part.last] for c in ("row", "doc_id")},
                    "n_tokens": pa.array(np.bincount(part.text, minlength=n)), "n_known": pa.array(add(is_known[place]).astype(np.int64)),
                    "base_score": pa.array(add(base_of[place])),
                    "score": pa.array(add(text_scores(weights, part) / np.log(10) + in_group_of[place] - less)),
                    "rare": pa.ListArray.from_arrays(pa.array(ends), pa.array([part.words[i] for i in rare], pa.binary()))})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = keep(texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        run, f"row long, doc_id {id_type}, n_tokens long, n_known long, base_score double, score double, rare array<binary>"), "scored-texts")
    # Rare words got no count yet: they meet theirs here, and those that no training text has count as none.
    n = F.coalesce("n_train", F.lit(0))
    met = (scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count(F.lit(1)).alias("times"))
           .join(counts.where("n_train > 0").select("word", "n_train"), "word", "left").groupBy("row").agg(
               F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("more_known"),
               F.sum(F.col("times") * F.log10(n + SMOOTH)).alias("more"), F.sum("times").alias("n_rare")))
    more = F.coalesce("more", F.lit(0.0))
    of_all = F.coalesce("n_rare", F.lit(0)) * F.lit(float(np.log10(total + SMOOTH * (distinct + 1))))
    return scored.drop("rare").join(met, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"), (F.col("base_score") + more - of_all).alias("base_score"),
        (F.col("score") + more).alias("score"))
