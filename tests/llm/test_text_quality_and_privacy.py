"""Quality measures and personal data against plain Python models. All texts are made up for the tests."""

import re
from collections import Counter

from pyspark.sql import functions as F

from tourspark.llm.disclosure import find_personal_data, remove_personal_data
from tourspark.llm.divergence import judge_quality, repeated_window_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "The cat sat on the mat and looked at the rain in the garden, for it was the first of May. "


def model(text):
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def test_counts_equal_model_and_junk_goes(spark):
    varied = lambda i: " ".join(f"{w}{i * k % 7 or ''}" if k % 5 == 0 else w for k, w in enumerate((PROSE * 6).split()))
    texts = [varied(i) for i in range(60)]
    texts += [None, "", " \n\t ", "a", "a b", "a b c a b c", "a a a a a", "x\ny\n\nx\n x", "é|<ü> #1 ß\x0bz", "The&&& cat%%% " * 3]
    symbols = " ".join(f"{w}$$$" for w in varied(3).split())
    docs = spark.createDataFrame([(i, t, "en", 1) for i, t in enumerate([*texts, symbols])], "doc_id long, text string, lang string, n_words int")
    got = {r.doc_id: r for r in judge_quality(docs, most_repeated=100).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == model(text), text
    assert all(got[i].kept for i in range(60))
    assert not got[len(texts)].kept and not got[60].kept
    assert judge_quality(docs.limit(0)).count() == 0


PRIVATE = [
    "a@b.c a@b.c+d@e.f x@y @z.q a@b..c é mail.me%now@my-host.example.org.", "1.2.3.4.5.6.7.8 256.1.1.1 00010.1.1.255 1.2.3",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111  1111 1111 1111", "call +1 (555) 123-4567 or +49 30 1, ++1234567890 12",
    "1 " * 3000, "a" * 5000 + "@", None, "", "no data",
]


def spans_of(text):
    text, out = text or "", []
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    for kind, pattern, valid in (
            ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
            ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m.group().split("."))),
            ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
            ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)):
        out += [(kind, m.start(), m.end()) for m in re.finditer(pattern, text) if valid(m)]
    return out


def test_patterns_equal_model(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(PRIVATE)], "doc_id long, text string, spans string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert got == {i: spans_of(t) for i, t in enumerate(PRIVATE)}
    assert find_personal_data(docs.limit(0)).count() == 0


def test_revealing_words_are_found_and_removed(spark):
    others = ["rain", "snow", "wind", "fog", "hail", "heat"]
    texts = [f"The {w} report {w}ing {w}ed {w}er. Ask Zanzibella at zz@mail.example for {w}" for w in others]
    texts += [f"The report on {w} {i} is for all" for i, w in enumerate(others * 20)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, hints int")
    got = {r.doc_id: r.text for r in remove_personal_data(docs).collect()}
    assert len(got) == len(texts)
    assert all("Zanzibella" not in t and "zz@" not in t for t in got.values())
    assert "<EMAIL>" in got[0] and "report" in got[0]
    assert all(got[i] == t for i, t in enumerate(texts) if i >= len(others))


def test_copied_documents_hide_no_revealing_word(spark):
    others = ["rain", "snow", "wind", "fog", "hail", "heat"]
    texts = [f"The {w} report. Ask Zanzibella at zz@mail.example for {w} news" for w in others] * 20
    texts += [f"The report on {w} {i} is for all who ask at noon" for i, w in enumerate(others * 20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all("Zanzibella" not in r.text for r in remove_personal_data(docs).collect())


def test_contexts_that_share_a_word_are_told_apart(spark):
    others = ["rain", "snow", "wind", "fog", "hail", "heat"]
    people = {"alpha": "Zanzibella", "beta": "Quorvin", "gamma": "Ysolfa", "delta": "Brimhild", "omega": "Tavrok", "sigma": "Ulmarine"}
    texts = [f"- {shared} {w}: {name}, {name}@mail.example -" for shared, name in people.items() for w in others]
    texts += [f"The {shared} report on {w} {i} is for all" for shared in people for i, w in enumerate(others * 20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert not [r.text for r in remove_personal_data(docs).collect() if any(name in r.text for name in people.values())]


def test_revealing_words_go_where_the_address_is_missing(spark):
    others = ["rain", "snow", "wind", "fog", "hail", "heat"]
    texts = [f"The {w} report. Ask Zanzibella at zz@mail.example for {w} news" for w in others]
    texts += [f"The report on {w} {i} is for all who ask at noon" for i, w in enumerate(others * 20)]
    alone = "Zanzibella wrote the report"
    rows = [*enumerate(texts), (1000, alone), (None, alone)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert all("Zanzibella" not in r.text for r in remove_personal_data(docs).collect())
    found = [[s.value for s in r.spans] for r in find_personal_data(docs).collect() if r.doc_id in (1000, None)]
    assert found == [["Zanzibella"]] * 2


def test_a_million_unlike_windows_have_no_repeats(spark):
    numbers = lambda n: F.transform(F.sequence(F.lit(1), F.lit(n)), lambda i: i.cast("string"))
    words = spark.range(1).select(numbers(2 ** 20 + 2).alias("unlike"), F.concat(numbers(2 ** 20), F.array(F.lit("7"), F.lit("8"), F.lit("9"))).alias("repeated"))
    assert words.select(repeated_window_words(F.col("unlike")), repeated_window_words(F.col("repeated"))).first() == (0, 6)
