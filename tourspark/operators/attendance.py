"""Who travelled: scanned tickets against the bookings of each departure."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourspark.functions.columns import status_in
from tourspark.operators.tickets import CONFIRMED_STATUSES


def departure_attendance(scans: DataFrame, bookings: DataFrame, schedules: DataFrame, first: date, last: date) -> DataFrame:
    """Expected and actual travellers, no-shows, refused tickets and odd scans of each departure from ``first`` to ``last``.

    ``scans`` has one row per scan, with booking_id and scan_date. Only scans on the day of departure let anybody
    travel. Scans of unknown bookings count nowhere here; see :func:`unknown_scans`.
    """
    days = schedules.where(F.col("departure_date").between(F.lit(first), F.lit(last))).select("schedule_id", "departure_date")
    per_day = scans.groupBy("booking_id", "scan_date").agg(F.count(F.lit(1)).alias("n"))
    today = F.col("scan_date") == F.col("departure_date")
    number = lambda when: F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0).cast("long"))
    booked = bookings.select("booking_id", "schedule_id", status_in("status", *CONFIRMED_STATUSES).alias("valid"),
                             (F.col("num_adults") + F.col("num_children")).alias("party")).join(days, "schedule_id")
    seen = booked.join(per_day, "booking_id", "left").groupBy("schedule_id", "booking_id", "valid", "party").agg(
        number(today).alias("today"), number(~today).alias("other"))
    came = F.col("today") > 0
    ids = lambda when: F.array_sort(F.collect_list(F.when(when, F.col("booking_id"))))
    party = lambda when: F.sum(F.when(when, F.col("party")).otherwise(0))
    settled = seen.groupBy("schedule_id").agg(
        party(F.col("valid")).alias("expected"), party(F.col("valid") & came).alias("travelled"),
        ids(F.col("valid") & ~came).alias("no_shows"), ids(~F.col("valid") & came).alias("refused"),
        F.sum(F.greatest(F.col("today") - 1, F.lit(0))).alias("repeat_scans"), F.sum("other").alias("wrong_day_scans"))
    or_none = lambda c: F.coalesce(c, F.array().cast("array<bigint>") if c in ("no_shows", "refused") else F.lit(0)).alias(c)
    return days.join(settled, "schedule_id", "left").select(
        "schedule_id", "departure_date", *[or_none(c) for c in settled.columns if c != "schedule_id"])


def unknown_scans(scans: DataFrame, bookings: DataFrame) -> DataFrame:
    """The scans that belong to no booking."""
    return scans.join(bookings.select("booking_id"), "booking_id", "left_anti")
