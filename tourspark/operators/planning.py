"""Planning reports: expected seats of coming departures, monthly sales, and guides who are missing or booked twice."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tourspark.functions.columns import half, is_cancelled


def seat_forecast(schedules: DataFrame, bookings: DataFrame, as_of: date, curve_from: date) -> DataFrame:
    """Expected seats of every departure from ``as_of`` on: the seats booked so far over the share usually booked by then.

    The share comes from all departures between ``curve_from`` and the day before ``as_of`` together: of their
    seats, those booked more days ahead than are left now. It is NULL if these departures sold no seats; a share
    of 0 gives no forecast. Cancelled bookings count nowhere.
    """
    day, left = F.lit(as_of), F.date_diff("departure_date", F.lit(as_of))
    # Bookings shrink to one row per schedule and day before anything is joined.
    booked = (bookings.where(~is_cancelled("status"))
              .groupBy("schedule_id", F.to_date("booking_date").alias("booked_on"))
              .agg(F.sum(F.col("num_adults") + F.col("num_children")).alias("seats")))
    past = schedules.where((F.col("departure_date") >= F.lit(curve_from)) & (F.col("departure_date") < day))
    ahead = (booked.join(past.select("schedule_id", "departure_date"), "schedule_id")
             .groupBy(F.date_diff("departure_date", "booked_on").alias("days")).agg(F.sum("seats").alias("seats")))
    coming = schedules.where(F.col("departure_date") >= day).select("schedule_id", "departure_date", "total_seats", left.alias("days"))
    # One row per number of days, so these windows stay small however many bookings there are.
    marks = ahead.unionByName(coming.select("days", F.lit(0).cast("long").alias("seats"))).groupBy("days").agg(F.sum("seats").alias("seats"))
    earlier = Window.orderBy(F.col("days").desc()).rowsBetween(Window.unboundedPreceding, -1)
    curve = marks.select("days", (F.coalesce(F.sum("seats").over(earlier), F.lit(0)).cast("double")
                                  / F.nullif(F.sum("seats").over(Window.partitionBy()), F.lit(0))).alias("share"))
    known = booked.where(F.col("booked_on") < day).groupBy("schedule_id").agg(F.sum("seats").alias("booked"))
    return (coming.join(curve, "days").join(known, "schedule_id", "left")
            .withColumn("booked", F.coalesce("booked", F.lit(0).cast("long")))
            .select("schedule_id", "departure_date", "total_seats", "booked", "share",
                    (F.col("booked") / F.nullif(F.col("share"), F.lit(0.0))).alias("forecast")))


SEAT_FORECAST_SQL = """
WITH b AS (SELECT b.schedule_id, num_adults + num_children AS seats, CAST(booking_date AS DATE) AS booked_on, departure_date
           FROM bookings b JOIN schedules s ON s.schedule_id = b.schedule_id WHERE lower(rtrim(status)) <> 'cancelled'),
coming AS (SELECT *, departure_date - DATE '2026-05-01' AS d FROM schedules WHERE departure_date >= DATE '2026-05-01'),
curve AS (SELECT d, sum(CASE WHEN departure_date - booked_on > d THEN seats ELSE 0 END) / sum(seats) AS share
          FROM (SELECT DISTINCT d FROM coming), b WHERE departure_date BETWEEN DATE '2025-05-01' AND DATE '2026-04-30' GROUP BY d),
known AS (SELECT schedule_id, sum(seats) AS booked FROM b WHERE booked_on < DATE '2026-05-01' GROUP BY ALL)
SELECT c.schedule_id, c.departure_date, c.total_seats, CAST(coalesce(k.booked, 0) AS BIGINT) AS booked, v.share,
       CASE WHEN v.share > 0 THEN coalesce(k.booked, 0) / v.share END AS forecast
FROM coming c LEFT JOIN curve v ON v.d = c.d LEFT JOIN known k ON k.schedule_id = c.schedule_id
"""


def monthly_sales(bookings: DataFrame, schedules: DataFrame, packages: DataFrame) -> DataFrame:
    """Bookings and revenue per destination and month of booking, beside the year before and the year so far.

    Every destination that was ever booked has a row for each month between the first and the last booking of
    the table. Revenue counts all bookings that aren't cancelled at the package's current price.
    """
    cancelled = is_cancelled("status")
    kept = lambda c: F.sum(F.when(~cancelled, F.col(c)).otherwise(0))
    month = F.trunc(F.to_date("booking_date"), "month")
    made = bookings.groupBy("schedule_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("bookings"), F.sum(cancelled.cast("long")).alias("cancelled"),
        kept("num_adults").alias("adults"), kept("num_children").alias("children"))
    price = F.col("price_per_person")
    sold = (made.join(schedules.select("schedule_id", "package_id"), "schedule_id")
            .join(packages.select("package_id", "destination", "price_per_person"), "package_id")
            .groupBy("destination", "month")
            .agg(F.sum("bookings").alias("bookings"), F.sum("cancelled").alias("cancelled"),
                 F.sum(F.col("adults") * price + F.col("children") * price * half()).cast("decimal(34,3)").alias("revenue")))
    bound = lambda pick: bookings.select(F.trunc(F.to_date(pick("booking_date")), "month")).scalar()
    months = F.explode(F.sequence(bound(F.min), bound(F.max), F.expr("INTERVAL 1 MONTH")))
    none = [F.lit(0).cast(sold.schema[c].dataType).alias(c) for c in ("bookings", "cancelled", "revenue")]
    every = sold.unionByName(sold.select("destination").distinct().select("destination", months.alias("month"), *none)).groupBy(
        "month", "destination").agg(*[F.sum(c).cast(sold.schema[c].dataType).alias(c) for c in ("bookings", "cancelled", "revenue")])
    # A destination has one row per month, so a year before is twelve rows before.
    by_month = Window.partitionBy("destination").orderBy("month")
    this_year = Window.partitionBy("destination", F.year("month")).orderBy("month")
    return every.select("month", "destination", "bookings", "cancelled", "revenue",
                        F.lag("revenue", 12).over(by_month).alias("revenue_year_before"),
                        F.sum("revenue").over(this_year).cast("decimal(34,3)").alias("revenue_year_to_date"))


MONTHLY_SALES_SQL = """
WITH b AS (SELECT destination, date_trunc('month', booking_date)::DATE AS month, lower(rtrim(status)) = 'cancelled' AS gone,
                  num_adults * price_per_person + num_children * price_per_person * 0.5 AS price
           FROM bookings JOIN schedules USING (schedule_id) JOIN packages USING (package_id)),
months AS (SELECT unnest(generate_series(min(date_trunc('month', booking_date)), max(date_trunc('month', booking_date)),
                                         INTERVAL 1 MONTH))::DATE AS month FROM bookings),
m AS (SELECT g.month, g.destination, count(b.price) AS bookings, count(*) FILTER (WHERE gone) AS cancelled,
             CAST(coalesce(sum(price) FILTER (WHERE NOT gone), 0) AS DECIMAL(34,3)) AS revenue
      FROM (SELECT * FROM months, (SELECT DISTINCT destination FROM b)) g
      LEFT JOIN b ON b.month = g.month AND b.destination = g.destination GROUP BY ALL)
SELECT m.*, y.revenue AS revenue_year_before,
       (SELECT CAST(sum(t.revenue) AS DECIMAL(34,3)) FROM m t WHERE t.destination = m.destination AND year(t.month) = year(m.month)
        AND t.month <= m.month) AS revenue_year_to_date
FROM m LEFT JOIN m y ON y.destination = m.destination AND y.month = m.month - INTERVAL 1 YEAR
"""


def _guides_on_tour(spans: DataFrame, wanted: DataFrame) -> DataFrame:
    """How many guides are on tour on any day of a stretch: (first, length, busy) for each of the ``wanted`` stretches.

    Of a guide's tours, the first that a stretch meets counts. For stretches of one length, that tour is met
    by those which begin in one range of days, so each tour adds one where that range starts and takes it back after it ends.
    """
    starts = spans.groupBy("guide_id", "first").agg(F.max("last").alias("last"))
    earlier = Window.partitionBy("guide_id").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    lengths = F.explode(wanted.select(F.collect_set("length")).scalar()).alias("length")
    met = (starts.withColumn("before", F.max("last").over(earlier)).select("*", lengths)
           .withColumn("from", F.greatest(F.date_add("before", 1), F.date_sub("first", F.col("length"))))
           .where(F.col("from") <= F.col("last")))
    change = lambda day, by: F.struct(day.alias("first"), F.lit(by).cast("long").alias("change"))
    changes = met.select("length", F.inline(F.array(change(F.col("from"), 1), change(F.date_add("last", 1), -1))))
    days = changes.unionByName(wanted.select("length", "first", F.lit(0).cast("long").alias("change"))).groupBy(
        "length", "first").agg(F.sum("change").alias("change"))
    return days.select("length", "first", F.sum("change").over(Window.partitionBy("length").orderBy("first")).alias("busy"))


def staffing_gaps(schedules: DataFrame, guides: DataFrame, as_of: date) -> DataFrame:
    """Departures from ``as_of`` on without a usable guide, or whose guide is on another tour on one of the same days.

    ``clashes`` counts these other tours, ``free_guides`` the active guides with no tour on any of the days.
    Tours are counted by day and never paired, so a guide with very many of them is no burden.
    """
    last = F.greatest("departure_date", "return_date")
    tours = schedules.select("schedule_id", "departure_date", "guide_id", F.col("departure_date").alias("first"), last.alias("last"),
                             F.date_diff(last, F.col("departure_date")).alias("length"))
    turn = lambda day, begun, ended: F.struct(F.col(day).alias("day"), F.lit(begun).alias("begun"), F.lit(ended).alias("ended"))
    turns = (tours.where("guide_id IS NOT NULL")
             .select("guide_id", F.inline(F.array(turn("first", 1, 0), turn("last", 0, 1))))
             .groupBy("guide_id", "day").agg(F.sum("begun").alias("begun"), F.sum("ended").alias("ended")))
    so_far = Window.partitionBy("guide_id").orderBy("day")
    totals = turns.select("guide_id", "day", F.sum("begun").over(so_far).alias("begun"),
                          (F.sum("ended").over(so_far) - F.col("ended")).alias("ended"))
    coming = tours.where(F.col("departure_date") >= F.lit(as_of))
    active = guides.where("is_active")
    busy = _guides_on_tour(tours.join(active.select("guide_id"), "guide_id"), coming.select("length", "first").distinct())
    # Tours that began by the last day, less those that ended before the first, less this one.
    clashes = F.when(F.col("is_active").isNotNull(), F.col("begun") - F.col("ended") - 1).otherwise(0).cast("long")
    problem: Column = (F.when(F.col("is_active").isNull(), "no_guide").when(~F.col("is_active"), "inactive_guide")
                       .when(F.col("clashes") > 0, "double_booked"))
    return (coming.join(guides.select("guide_id", "is_active"), "guide_id", "left")
            .join(totals.select("guide_id", F.col("day").alias("last"), "begun"), ["guide_id", "last"], "left")
            .join(totals.select("guide_id", F.col("day").alias("first"), "ended"), ["guide_id", "first"], "left")
            .join(busy, ["length", "first"])
            .withColumn("clashes", clashes).withColumn("problem", problem).where("problem IS NOT NULL")
            .select("schedule_id", "departure_date", "guide_id", "problem", "clashes",
                    (active.select(F.count(F.lit(1))).scalar() - F.col("busy")).alias("free_guides")))


STAFFING_GAPS_SQL = """
WITH t AS (SELECT schedule_id, guide_id, departure_date AS a, greatest(departure_date, return_date) AS z FROM schedules),
c AS (SELECT t.*, g.is_active,
        CASE WHEN g.guide_id IS NULL THEN 0 ELSE (SELECT count(*) FROM t o WHERE o.guide_id = t.guide_id
             AND o.schedule_id <> t.schedule_id AND o.a <= t.z AND o.z >= t.a) END AS clashes,
        (SELECT count(*) FROM guides WHERE is_active) - (SELECT count(DISTINCT o.guide_id) FROM t o JOIN guides f ON f.guide_id = o.guide_id
             WHERE f.is_active AND o.a <= t.z AND o.z >= t.a) AS free_guides
      FROM t LEFT JOIN guides g ON g.guide_id = t.guide_id WHERE t.a >= DATE '2026-05-01')
SELECT schedule_id, a AS departure_date, guide_id,
       CASE WHEN is_active IS NULL THEN 'no_guide' WHEN NOT is_active THEN 'inactive_guide' ELSE 'double_booked' END AS problem,
       clashes, free_guides
FROM c WHERE is_active IS NULL OR NOT is_active OR clashes > 0
"""
