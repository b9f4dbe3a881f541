"""Removing personal data and the words that give it away.

Email addresses, IP addresses, card and phone numbers are found by pattern. Words
near them can still tell who is meant: a name that keeps turning up beside one
address identifies it. How much of an entity's information a word reveals is the
pointwise mutual information of the two in the corpus, as a share of the entity's own
information: 0 if the word says nothing, 1 if it occurs only with the entity. Words
above one threshold are replaced by a general mark, above a higher one they are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourspark.llm.store import beside, keep, let

SPAN = "struct<kind:string,start:int,end:int,value:string>"

# Quantifiers are possessive and a match begins at the start of its run of characters or where
# the last match ended: the same matches as with plain ones, in linear time on long runs.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
# Shorter runs than 13 digits can't be cards and are passed over.
CARD = r"[0-9](?:[\x20-]?+[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_IN_RANGE = r"^0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})){3}$"

MARKS = {"email": "<EMAIL>", "ip": "<IP>", "card": "<CARD>", "phone": "<PHONE>", "hint": "<WORD>", "telltale": ""}


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of a card number add up by the Luhn rule, with 13 to 19 of them."""
    def total(d: Column) -> Column:
        digit = lambda i: F.substring(d, F.length(d) - i + 1, F.lit(1)).cast("int")
        return F.aggregate(F.sequence(F.lit(1), F.length(d)), F.lit(0), lambda acc, i: acc + F.when(
            i % 2 == 1, digit(i)).when(digit(i) > 4, digit(i) * 2 - 9).otherwise(digit(i) * 2))
    return let(_digits(value), lambda d: F.when(F.length(d).between(13, 19), total(d) % 10 == 0).otherwise(False))


def find_spans(text: Column, kind: str, pattern: Column, valid=lambda value: F.lit(True)) -> Column:
    """Matches of a pattern from left to right with their places in code points; failing ones are left out."""
    # The pieces between the matches tell where each match begins.
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, 0).alias("value"))
    none = F.array().cast(f"array<{SPAN}>")

    def add(acc: Column, piece: Column) -> Column:
        value = piece.getField("value")
        start = acc.getField("at") + F.length(piece.getField("gap"))
        end = start + F.coalesce(F.length(value), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), value.alias("value")).cast(SPAN)
        spans = F.when(value.isNotNull() & valid(value), F.concat(acc.getField("spans"), F.array(span))).otherwise(acc.getField("spans"))
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda acc: acc.getField("spans"))


def personal_spans(text: Column) -> Column:
    """Emails, IP addresses, cards and phones of a text, in this order, each from left to right."""
    none = F.array().cast(f"array<{SPAN}>")
    n_digits = lambda value: F.length(_digits(value))
    return F.concat(
        F.when(text.contains("@"), find_spans(text, "email", F.lit(EMAIL))).otherwise(none),
        F.when(text.rlike(IP), find_spans(text, "ip", F.lit(IP), lambda v: v.rlike(IP_IN_RANGE))).otherwise(none),
        F.when(text.rlike(CARD), find_spans(text, "card", F.lit(CARD), passes_luhn)).otherwise(none),
        F.when(text.contains("+"), find_spans(text, "phone", F.lit(PHONE), lambda v: n_digits(v).between(9, 15))).otherwise(none))


def _terms(text: Column) -> Column:
    return F.array_distinct(F.array_remove(F.split(F.lower(text), r"[^\p{L}]+"), ""))


def same_entity(kind: Column, value: Column) -> Column:
    """One spelling for an address or number, however it is written."""
    return F.when(kind.isin("card", "phone"), _digits(value)).otherwise(F.lower(value))


def disclosing_terms(found: DataFrame, docs: DataFrame, reach: int, least_contexts: int, hint_at: float) -> DataFrame:
    """Words that reveal an entity: one row (entity, term, disclosure) per pair at or above ``hint_at``.

    Probabilities are shares of all unlike texts, so copies of a text are one observation. The
    pair needs ``least_contexts`` contexts with unlike words, so neither do copies of one passage
    in several texts add up. As a safe bound for small numbers, each word counts as if one more text
    had it without the entity.
    """
    span = F.col("span")
    near = F.concat_ws(" ", F.substring(F.col("text"), F.greatest(span["start"] - reach + 1, F.lit(1)), F.least(span["start"], F.lit(reach))),
                       F.substring(F.col("text"), span["end"] + 1, F.lit(reach)))
    # The first and last piece may be cut words; they are dropped by taking only words between separators.
    inner = F.regexp_replace(near, r"^[\p{L}]+|[\p{L}]+$", "")
    contexts = found.where(F.size("spans") > 0).select("text_key", "text", F.explode("spans").alias("span")).select(
        "text_key", same_entity(span["kind"], span["value"]).alias("entity"), _terms(inner).alias("terms"))
    contexts = contexts.withColumn("context", F.xxhash64(F.sort_array("terms")))
    n_texts, n_contexts = F.countDistinct("text_key"), F.countDistinct("context").alias("n_contexts")
    entities = contexts.groupBy("entity").agg(n_texts.alias("n_entity"), n_contexts).where(F.col("n_contexts") >= least_contexts)
    pairs = (contexts.join(entities.drop("n_contexts"), "entity").select("entity", "n_entity", "text_key", "context", F.explode("terms").alias("term"))
             .groupBy("entity", "n_entity", "term").agg(n_texts.alias("n_both"), n_contexts)
             .where(F.col("n_contexts") >= least_contexts))
    pairs = keep(pairs, "disclosure-pairs")
    wanted = keep(pairs.select("term").distinct(), "disclosure-terms")
    copies = keep(found.groupBy("text_key").agg(F.count(F.lit(1)).alias("n_copies")), "text-copies")
    # Each of n copies counts as one nth, so whole texts need not be brought together.
    share = 1 / F.coalesce("n_copies", F.lit(1))
    counts = (docs.select("text", F.xxhash64("text").alias("text_key")).join(beside(copies.where(F.col("n_copies") > 1)), "text_key", "left")
              .select(share.alias("share"), F.explode(_terms(F.col("text"))).alias("term"))
              .groupBy("term").agg(F.round(F.sum("share")).alias("n_term")).join(wanted, "term", "left_semi"))
    n_docs = F.lit(float(max(copies.count(), 2)))
    shared = F.log(F.col("n_both") * n_docs / (F.col("n_entity") * (F.greatest("n_term", "n_both") + 1)))
    disclosure = shared / F.greatest(F.log(n_docs / F.col("n_entity")), F.lit(1e-9))
    return pairs.join(counts, "term").withColumn("disclosure", disclosure).where(F.col("disclosure") >= hint_at).select(
        "entity", "term", "disclosure")


def disclosed_words(docs: DataFrame, found: DataFrame, reach: int, least_contexts: int, hint_at: float,
                    remove_at: float) -> DataFrame:
    """Revealing words per text: (doc_id, text_key, hints, telltales), only for texts that have any.

    A word gives its entity away in every text, also where the entity itself isn't written. One
    that reveals several entities counts by the one it reveals most of.
    """
    terms = keep(disclosing_terms(found, docs, reach, least_contexts, hint_at).groupBy("term").agg(
        F.max("disclosure").alias("disclosure")), "disclosing-terms")
    used = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.explode(_terms(F.col("text"))).alias("term"))
    return keep(used.join(beside(terms), "term").groupBy("doc_id", "text_key").agg(
        F.collect_set(F.when(F.col("disclosure") < remove_at, F.col("term"))).alias("hints"),
        F.collect_set(F.when(F.col("disclosure") >= remove_at, F.col("term"))).alias("telltales")), "disclosed-documents")


def word_spans(text: Column, kind: str, words: Column) -> Column:
    """Places of given words in a text."""
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(words, "|"), F.lit(r")(?!\p{L})"))
    return F.when(F.size(words) > 0, find_spans(text, kind, pattern)).otherwise(F.array().cast(f"array<{SPAN}>"))


def _found(docs: DataFrame) -> DataFrame:
    """Pattern matches of every text; only texts with a match are kept along."""
    found = docs.select("text", F.xxhash64("text").alias("text_key"), personal_spans(F.col("text")).alias("spans"))
    return keep(found.withColumn("text", F.when(F.size("spans") > 0, F.col("text"))), "personal-spans")


def _with_spans(docs: DataFrame, reach: int, least_contexts: int, hint_at: float, remove_at: float) -> tuple[DataFrame, Column]:
    """The rows with the revealing words of their texts beside them, and the places of all that is private."""
    content = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = disclosed_words(content, _found(content), reach, least_contexts, hint_at, remove_at).toDF(
        "disclosed_in", "disclosed_text", "disclosed_hints", "disclosed_telltales")
    text = docs["text"]
    here = docs["doc_id"].eqNullSafe(words["disclosed_in"]) & (F.xxhash64(text) == words["disclosed_text"])
    none = F.array().cast("array<string>")
    spans = F.concat(personal_spans(text), word_spans(text, "hint", F.coalesce(words["disclosed_hints"], none)),
                     word_spans(text, "telltale", F.coalesce(words["disclosed_telltales"], none)))
    return docs.join(words, here, "left"), spans


def find_personal_data(docs: DataFrame, reach: int = 80, least_contexts: int = 2, hint_at: float = 0.8,
                       remove_at: float = 0.95) -> DataFrame:
    """Personal data of every document: (doc_id, spans), one row per input row.

    Takes doc_id and text. ``spans`` holds kind, start, end (code points, end exclusive) and
    value: emails, ips, cards and phones, then the words that reveal an entity of any document
    as ``hint`` (to be generalised) or ``telltale`` (to be removed). Words are learned within
    ``reach`` characters of an entity, from at least ``least_contexts`` unlike contexts, and found
    in all texts. Null and empty texts have no spans, repeated rows give repeated rows, and an
    empty table gives an empty result. Other columns are ignored.
    """
    found, spans = _with_spans(docs, reach, least_contexts, hint_at, remove_at)
    return found.select(docs["doc_id"], spans.alias("spans"))


def remove_personal_data(docs: DataFrame, reach: int = 80, least_contexts: int = 2, hint_at: float = 0.8,
                         remove_at: float = 0.95) -> DataFrame:
    """The same rows and columns with personal data and revealing words taken out of the texts.

    Finds what :func:`find_personal_data` finds. Null texts stay null.
    """
    found, spans = _with_spans(docs, reach, least_contexts, hint_at, remove_at)
    text = docs["text"]
    clean = let(spans, lambda s: redact(text, s))
    return found.select(*[F.when(text.isNotNull(), clean).alias("text") if c == "text" else docs[c] for c in docs.columns])


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its mark; of spans that overlap, the first gives the mark."""
    mark = F.create_map(*[F.lit(x) for pair in MARKS.items() for x in pair])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def add(acc: Column, s: Column) -> Column:
        at = acc["at"]
        out = F.when(s["start"] >= at, F.concat(acc["out"], F.substring(text, at + 1, s["start"] - at), F.element_at(mark, s["kind"]))).otherwise(acc["out"])
        return F.struct(F.greatest(at, s["end"]).alias("at"), out.alias("out"))

    return F.when(F.size(spans) > 0, F.aggregate(
        ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), add,
        lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))).otherwise(text)
