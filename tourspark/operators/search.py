"""Many searches at once: which of a list of terms occur in which texts.

Every text is cut into short pieces, and a term is looked up by its own beginning, so texts and terms meet in
one equi-join and no text is scanned once per term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourspark.functions.columns import english_name, lower_no_ws, ticket_code

# Longest piece. Shorter terms are found by their exact piece; the rest of a longer term is compared afterwards.
PIECE = 8
# First characters that tell where in a text a term may begin. There are few such pairs, however many terms there are.
START = 2
# Terms that may be sent to every task; more are met by a shuffle of the pieces.
MOST_SENT = 1_000_000


def pieces(texts: DataFrame, key: str, wanted: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """The stretches of each text that may be the ``piece`` of a wanted term: (key, text, piece).

    A stretch begins like some piece and is as long as one that begins so. Most places of a text are left out
    by their first characters, before anything is cut there.
    """
    start = min([START, *sizes])
    begins = wanted.groupBy(F.substring("piece", 1, start).alias("start")).agg(F.collect_set(F.length("piece")).alias("lengths"))
    places = texts.where(F.length("text") >= start).select(
        key, "text", F.explode(F.sequence(F.lit(1), F.length("text") - start + 1)).alias("at"))
    return (places.join(F.broadcast(begins), F.substr("text", "at", F.lit(start)) == F.col("start"))
            .select(key, "text", "at", F.explode("lengths").alias("length"))
            .where(F.col("at") + F.col("length") <= F.length("text") + 1)
            .select(key, "text", F.substr("text", "at", "length").alias("piece")))


def terms_in(texts: DataFrame, terms: DataFrame, key: str, sizes: dict[int, int]) -> DataFrame:
    """For each ``key`` of ``texts``, the terms that occur in its text: (key, terms).

    Takes (key, text) and distinct non-empty (term), with their numbers by the length of their piece. A text holds
    fewer terms than it has stretches of characters, so the lists stay short however many terms there are. Texts
    without any give no row.
    """
    wanted = terms.select("term", F.substring("term", 1, PIECE).alias("piece"))
    # Spark takes the pieces for as small as their texts and would send them all to every task by way of the driver.
    met = F.broadcast(wanted) if sum(sizes.values()) <= MOST_SENT else wanted.hint("merge")
    found = (pieces(texts, key, wanted, sizes).join(met, "piece")
             .where((F.length("term") <= PIECE) | F.col("text").contains(F.col("term"))))
    return found.groupBy(key).agg(F.collect_set("term").alias("terms"))


def answer_searches(searches: DataFrame, bookings: DataFrame, customers: DataFrame, schedules: DataFrame,
                    packages: DataFrame) -> DataFrame:
    """How often each term was searched, how many bookings it finds, and the newest of them.

    ``searches`` has one row per search, with its ``term``. A booking is found by its ticket code, its customer's
    name or its tour's name, ignoring case and white space; the empty term finds every booking. NULL is no search.
    """
    asked = searches.select(lower_no_ws("term").alias("term")).where("term IS NOT NULL").groupBy("term").agg(
        F.count(F.lit(1)).alias("searches"))
    terms = asked.where("term <> ''").select("term")
    length = F.least(F.length("term"), F.lit(PIECE)).alias("length")
    sizes = {r["length"]: r["count"] for r in terms.groupBy(length).count().collect()}
    holds = lambda df, key, text: terms_in(df.select(key, lower_no_ws(text).alias("text")), terms, key, sizes)
    by_code = holds(bookings, "booking_id", ticket_code()).withColumnRenamed("terms", "_code")
    by_name = holds(customers, "customer_id", F.col("full_name")).withColumnRenamed("terms", "_name")
    by_tour = holds(packages, "package_id", english_name()).withColumnRenamed("terms", "_tour")
    tours = schedules.select("schedule_id", "package_id").join(by_tour, "package_id").select("schedule_id", "_tour")
    lists = [F.coalesce(c, F.array().cast("array<string>")) for c in ("_code", "_name", "_tour")]
    # Each booking counts once per term, so counts are added up before anything is shuffled.
    found = (bookings.select("booking_id", "customer_id", "schedule_id")
             .join(by_code, "booking_id", "left").join(by_name, "customer_id", "left").join(tours, "schedule_id", "left")
             .select("booking_id", F.explode(F.array_distinct(F.concat(*lists, F.array(F.lit(""))))).alias("term"))
             .groupBy("term").agg(F.count(F.lit(1)).alias("matches"), F.max("booking_id").alias("newest_booking_id")))
    return asked.join(found, "term", "left").select(
        "term", "searches", F.coalesce("matches", F.lit(0).cast("long")).alias("matches"), "newest_booking_id")
