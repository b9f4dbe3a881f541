"""Report jobs: seats, status summary, revenue, KPIs, availability and booking views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tourspark.operators import reports as r
from tourspark.plans import AS_OF
from tourspark.sources.tables import Tables


def seats_booked(spark: SparkSession, source: str) -> DataFrame:
    return r.seats_booked(Tables(spark, source).bookings)


def booking_summary(spark: SparkSession, source: str) -> DataFrame:
    return r.booking_summary(Tables(spark, source).bookings)


def package_revenue(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return r.package_revenue(t.bookings, t.schedules, t.packages)


def dashboard_kpis_sales(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return r.dashboard_kpis(t.bookings, t.customers, t.schedules, t.payments, role="Sales")


def dashboard_kpis_admin(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return r.dashboard_kpis(t.bookings, t.customers, t.schedules, t.payments, t.packages, role="Admin")


def schedule_availability(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return r.schedule_availability(t.schedules, t.packages, t.guides, t.bookings)


def booking_details(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return r.booking_details(t.bookings, t.customers, t.schedules, t.packages, t.guides)


def pending_approvals(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return r.pending_approvals(t.bookings, t.customers, t.schedules, t.packages)


def recent_bookings(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return r.recent_bookings(t.bookings, t.customers, t.schedules, t.packages)


def upcoming_schedules(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return r.upcoming_schedules(t.schedules, t.guides, t.bookings, AS_OF)


def overbooked_schedules(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return r.overbooked_schedules(t.schedules, t.bookings, t.packages)


def booking_options(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return r.booking_options(t.customers, t.schedules, t.packages, t.bookings)


def dashboard_refresh(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Rebuild the staff dashboard for the Admin role.

    Writes the package revenue table, the ten highest-id bookings, the five newest
    audit rows, the PendingReview approval queue and the booking summary as one
    new snapshot, and returns the KPI row.
    """
    from tourspark.operators.audit import recent_audit
    from tourspark.session import run_dir
    from tourspark.sources.tables import write_snapshot, write_snapshots
    t = Tables(spark, source)
    target = target or run_dir(spark, "dashboard_refresh")
    folder = write_snapshots({
        "package_revenue": r.package_revenue(t.bookings, t.schedules, t.packages),
        "recent_bookings": r.recent_bookings(t.bookings, t.customers, t.schedules, t.packages),
        "recent_audit": recent_audit(t.audit_logs, t.employees),
        "pending_approvals": r.pending_approvals(t.bookings, t.customers, t.schedules, t.packages),
        "booking_summary": r.booking_summary(t.bookings),
    }, target)
    sid = folder.rsplit("snapshot-", 1)[1]
    kpis = r.dashboard_kpis(t.bookings, t.customers, t.schedules, t.payments, t.packages, role="Admin",
                            revenue=spark.read.parquet(f"{folder}/package_revenue.parquet"))
    write_snapshot(kpis, target, "kpis", sid)
    return spark.read.parquet(f"{folder}/kpis.parquet")
