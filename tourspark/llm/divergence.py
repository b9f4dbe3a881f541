"""Quality rules with a distribution test against the text's language.

Next to plain counts, each document gets two histograms: its character classes and
its most common function words. Medians over all documents of a language that pass
the plain rules, which junk hardly moves, serve as that language's reference. A document whose Jensen-Shannon
distance to the reference is large does not read like its language and is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tourspark.llm.store import keep, let, words_of

# Common function words of English, German, French and Spanish.
FUNCTION_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "for", "was", "with",
    "der", "die", "und", "das", "von", "zu", "ist", "den", "ein", "nicht",
    "le", "la", "les", "des", "et", "du", "que", "pour", "dans", "une",
    "el", "los", "de", "en", "y", "las", "por", "con", "un", "para",
]
# Letters in lower and upper case, punctuation, symbols. Digits are left out: numbers are no sign of junk.
N_CLASSES = 4


def repeated_window_words(words: Column) -> Column:
    """Words that lie in a 3-word window found at least twice in the text."""

    def covered(w: Column) -> Column:
        # Sorted by hash and then place, equal windows stand side by side.
        windows = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.struct(
            F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("hash"), i.cast("long").alias("place")))
        same = lambda v, other: F.coalesce(v["hash"] == other["hash"], F.lit(False))
        starts = lambda s: F.sort_array(F.transform(
            F.filter(s, lambda v, i: same(v, F.get(s, i + 1)) | same(v, F.get(s, i - 1))), lambda v: v["place"]))
        # Each window adds three words, or fewer if the one before it began less than three words earlier.
        added = lambda p: F.aggregate(
            F.transform(p, lambda v, i: F.least(F.lit(3).cast("long"), F.coalesce(v - F.get(p, i - 1), F.lit(3).cast("long")))),
            F.lit(0).cast("long"), lambda total, n: total + n)
        return let(let(F.sort_array(windows), starts), added)

    return let(words, lambda w: F.when(F.size(w) < 4, F.lit(0).cast("long")).otherwise(covered(w)))


def text_measures(docs: DataFrame) -> DataFrame:
    """Plain counts and both histograms of every text: one row (doc_id, lang, counts, classes, function_words)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    left = lambda dropped: F.length(F.regexp_replace(text, dropped, "")).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    used = F.filter(F.col("words"), lambda w: F.lower(w).isin(FUNCTION_WORDS))
    # Every word between two spaces of its own, so that removing one leaves the others whole.
    spaced = F.concat(F.lit(" "), F.lower(F.array_join(used, "  ")), F.lit(" "))
    counts = let(spaced, lambda s: F.array(*[
        ((F.length(s) - F.length(F.replace(s, F.lit(f" {w} "), F.lit("")))) / (len(w) + 2)).cast("double") for w in FUNCTION_WORDS]))
    measured = docs.select("doc_id", "lang", "text", words_of(F.col("text")).alias("words")).select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        left(r"[^#*$%&|<>]+").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"),
        left(r"[^\p{Lu}]+").alias("upper"), left(r"[^0-9]+").alias("digits"),
        left(r"[\p{L}0-9#*$%&|<>\x20\x09-\x0D]+").alias("marks"), counts.alias("function_words"))
    lower = F.col("word_chars") - F.col("upper") - F.col("digits") - F.col("marks") - F.col("n_symbols")
    return measured.withColumn("classes", F.array(*[c.cast("double") for c in (
        lower, F.col("upper"), F.col("marks"), F.col("n_symbols"))])).drop("upper", "digits", "marks")


def shares(counts: Column, rest: Column | None = None) -> Column:
    """Counts as shares of their sum; ``rest``, if given, is one more class."""
    whole = counts if rest is None else F.concat(counts, F.array(rest))
    return let(whole, lambda c: let(F.aggregate(c, F.lit(0.0), lambda a, b: a + b), lambda total: F.transform(
        c, lambda v: F.when(total > 0, v / total).otherwise(0.0))))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two distributions: 0 for equal ones, 1 for disjoint ones."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2))


def language_references(measured: DataFrame, least_docs: int) -> DataFrame:
    """Median histograms per language over documents that pass the plain rules: (ref_lang, ref_classes, ref_words).

    A language with fewer than ``least_docs`` such documents uses the mean of all languages' medians.
    """
    medians = lambda name, n: [F.percentile_approx(F.when(~F.col("base_failed"), F.get(name, i)), 0.5, 1000)
                               .alias(f"{name}_{i}") for i in range(n)]
    n_words = len(FUNCTION_WORDS) + 1
    by_lang = measured.groupBy(F.col("lang").alias("ref_lang")).agg(
        F.sum((~F.col("base_failed")).cast("long")).alias("n"), *medians("classes", N_CLASSES), *medians("function_words", n_words))
    everything = Window.partitionBy()  # one row per language
    own = lambda c: F.coalesce(F.when(F.col("n") >= least_docs, F.col(c)),
                               F.sum(F.col(c) * F.col("n")).over(everything) / F.sum("n").over(everything), F.lit(0.0))
    return by_lang.select("ref_lang", shares(F.array(*[own(f"classes_{i}") for i in range(N_CLASSES)])).alias("ref_classes"),
                          shares(F.array(*[own(f"function_words_{i}") for i in range(n_words)])).alias("ref_words"))


def judge_quality(docs: DataFrame, least_words: int = 50, most_repeated: int = 50, most_class_distance: float = 0.15,
                  most_word_distance: float = 0.45, least_words_for_histogram: int = 100,
                  least_docs: int = 50) -> DataFrame:
    """Quality verdict per document: plain counts, distances to the language reference, and kept.

    Takes doc_id, text and lang; returns one row per input row with n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, base_failed (under ``least_words`` words, or over
    ``most_repeated`` percent of them in repeated windows), class_distance, word_distance and kept.
    The function words of texts under ``least_words_for_histogram`` words are too few to judge
    and are not held against them. A null text has no words and fails; a null language is a
    language of its own. An empty table gives an empty result. Other columns are ignored.
    """
    measured = text_measures(docs)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    rest = F.col("n_words") - F.aggregate("function_words", F.lit(0.0), lambda a, b: a + b)
    measured = keep(measured.withColumn("base_failed", failed).withColumn("classes", shares(F.col("classes")))
                    .withColumn("function_words", shares(F.col("function_words"), rest)), "quality-measures")
    references = keep(language_references(measured, least_docs), "quality-references")
    close = (F.col("class_distance") <= most_class_distance) & (
        (F.col("n_words") < least_words_for_histogram) | (F.col("word_distance") <= most_word_distance))
    return (measured.join(references, F.col("lang").eqNullSafe(F.col("ref_lang")))
            .withColumn("class_distance", js_distance(F.col("classes"), F.col("ref_classes")))
            .withColumn("word_distance", js_distance(F.col("function_words"), F.col("ref_words")))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "class_distance", "word_distance", (~F.col("base_failed") & close).alias("kept")))
