"""Planning jobs: seat forecasts, monthly sales, staffing, attendance, searches and merged accounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tourspark.operators import attendance, people, planning, search
from tourspark.plans import AS_OF
from tourspark.session import run_dir
from tourspark.sources.layers import Changes
from tourspark.sources.tables import Tables, read_snapshot, write_snapshot, write_snapshots

# The departures that show how early travellers book, and those settled by default.
CURVE_FROM = date(2025, 5, 1)
SETTLED_FROM, SETTLED_TO = date(2026, 1, 1), date(2026, 4, 30)


def seat_forecast(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return planning.seat_forecast(t.schedules, t.bookings, AS_OF, CURVE_FROM)


def monthly_sales(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write the sales report table and return it."""
    t = Tables(spark, source)
    report = planning.monthly_sales(t.bookings, t.schedules, t.packages)
    folder = write_snapshot(report, target or run_dir(spark, "monthly_sales"), "monthly_sales")
    return read_snapshot(spark, folder, "monthly_sales")


def guide_staffing_gaps(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return planning.staffing_gaps(t.schedules, t.guides, AS_OF)


def departure_attendance(spark: SparkSession, source: str, scans: DataFrame, target: str | None = None) -> DataFrame:
    """Settle the departures of the default period; scans that belong to no booking go to ``unknown_scans``.

    ``scans`` has booking_id and scan_date; other columns are kept in the report of unknown scans.
    """
    t = Tables(spark, source)
    settled = attendance.departure_attendance(scans, t.bookings, t.schedules, SETTLED_FROM, SETTLED_TO)
    folder = write_snapshots({"departure_attendance": settled, "unknown_scans": attendance.unknown_scans(scans, t.bookings)},
                             target or run_dir(spark, "departure_attendance"))
    return read_snapshot(spark, folder, "departure_attendance")


def answer_searches(spark: SparkSession, source: str, searches: DataFrame) -> DataFrame:
    """What each logged search (``term``) finds among all bookings."""
    t = Tables(spark, source)
    return search.answer_searches(searches, t.bookings, t.customers, t.schedules, t.packages)


def merge_customers(spark: SparkSession, source: str, given: DataFrame, target: str | None = None) -> DataFrame:
    """Bring the bookings of each person together under their lowest customer_id.

    ``given`` holds details that customers gave elsewhere (customer_id, email, passport). Only bookings that
    move are written, over ``source``. Returns every customer with their person's accounts and bookings.
    """
    t = Tables(spark, source)
    target = target or run_dir(spark, "merge_customers")
    folder = write_snapshot(people.same_person(t.customers, given), target, "persons", base=source)
    persons = read_snapshot(spark, folder, "persons")
    moved = t.bookings.join(persons.where("person_id <> customer_id"), "customer_id").drop("customer_id").withColumnRenamed(
        "person_id", "customer_id").select(*t.bookings.columns)
    write_snapshot(Changes(moved), target, "bookings", folder.rsplit("snapshot-", 1)[1], base=source)
    return people.person_accounts(persons, t.bookings)
