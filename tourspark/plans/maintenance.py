"""Maintenance and data-quality jobs: validated load, nightly audit, edits, reloads and backfills."""

from __future__ import annotations

import functools
import re
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourspark.operators import edits as ed
from tourspark.operators import maintenance as mt
from tourspark.operators import quality as q
from tourspark.operators import rekey
from tourspark.operators import reports as rep
from tourspark.operators.audit import audit_rows, audit_trail
from tourspark.plans import AS_OF, NOW
from tourspark.session import run_dir, small_tasks
from tourspark.sources.layers import Changes
from tourspark.sources.schemas import DOMAIN_TABLES, SPECS
from tourspark.sources.tables import (Tables, concurrently, read_snapshot, read_table, write_snapshot,
                                      write_snapshots)

# Fallback image of packages without a mapped picture.
FALLBACK_IMAGE = "/media/fallback.jpg"
# Where the site serves package pictures.
IMAGE_URL = "/media/tours"
# Proposed booking status constraint to test before adopting it.
PROPOSED_STATUSES = ["Pending", "Confirmed", "Cancelled"]


def load_domain_tables(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Read the eight domain tables under their declared schemas, canonicalise statuses and emails,
    quarantine rows breaking not-null, key, foreign-key or status rules, and write the kept rows as
    a new snapshot (quarantined rows go beside it, with their reasons).

    Returns one row per table: rows_read, rows_kept, rows_quarantined.
    """
    raw = {name: read_table(spark, source, name) for name in DOMAIN_TABLES}
    target = target or run_dir(spark, "load_domain_tables")
    sid = uuid.uuid4().hex

    def load(name: str) -> str:
        checked = q.load_with_quarantine(name, raw[name], raw)
        # The check is written once and both halves are read back, so the joins run once.
        staged = write_snapshot(checked, target, f"_staged_{name}", sid)
        rows = spark.read.parquet(f"{staged}/_staged_{name}.parquet")
        write_snapshot(rows.where(F.size("_reasons") == 0).drop("_reasons"), target, name, sid,
                       sort_by=[SPECS[name].key])
        write_snapshot(rows.where(F.size("_reasons") > 0), target, f"{name}_quarantine", sid)
        return staged

    # Each table's check reads only the raw tables, so the eight loads run side by side.
    folder = concurrently([lambda name=name: load(name) for name in DOMAIN_TABLES])[0]
    parts = []
    for name in DOMAIN_TABLES:
        kept = spark.read.parquet(f"{folder}/{name}.parquet").select(F.lit(1).alias("k"), F.lit(0).alias("q"))
        quar = spark.read.parquet(f"{folder}/{name}_quarantine.parquet").select(F.lit(0).alias("k"), F.lit(1).alias("q"))
        parts.append(kept.unionByName(quar).agg(F.count(F.lit(1)).alias("rows_read"), F.sum("k").cast("long")
                                                .alias("rows_kept"), F.sum("q").cast("long").alias("rows_quarantined"))
                     .select(F.lit(name).alias("table_name"), F.col("rows_read"),
                             F.coalesce(F.col("rows_kept"), F.lit(0)).alias("rows_kept"),
                             F.coalesce(F.col("rows_quarantined"), F.lit(0)).alias("rows_quarantined")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bulk_load(spark: SparkSession, sources: dict[str, DataFrame], now: datetime = NOW, target: str | None = None,
              order: str = "seq") -> DataFrame:
    """Rebuild the domain tables from raw rows, parents before children, as one new snapshot.

    Values are typed by the table specs (text converted with ``try_cast``), defaults
    fill missing values and missing keys are numbered after the largest given key
    in ``order``.  Tables without rows are written empty.  Returns the table list
    of the new snapshot (columns, row counts).
    """
    target = target or run_dir(spark, "bulk_load")
    sid = None
    folder = None
    for name in DOMAIN_TABLES:
        rows = sources.get(name)
        if rows is None:
            table = spark.createDataFrame([], SPECS[name].schema)
        else:
            table = mt.fill_table(name, rows, now, order if order in rows.columns else None)
        folder = write_snapshot(table, target, name, sid)
        sid = folder.rsplit("snapshot-", 1)[1]
    from tourspark.sources.tables import table_inventory
    return table_inventory(spark, folder, DOMAIN_TABLES)


def rebuild_with_new_keys(spark: SparkSession, source: str, now: datetime = NOW, target: str | None = None) -> DataFrame:
    """Load all eight tables into an empty database under fresh keys, parents before children.

    Returns each source row's old and new key; rows that could not be loaded have no new one.
    """
    t = Tables(spark, source)
    target = target or run_dir(spark, "rebuild_with_new_keys")
    sid = uuid.uuid4().hex
    keys: dict[str, DataFrame] = {}

    def number(name: str) -> None:
        folder = write_snapshot(rekey.new_keys(name, t[name], keys), target, f"{name}_keys", sid)
        keys[name] = read_snapshot(spark, folder, f"{name}_keys")

    # Tables of one wave refer only to those of earlier waves.
    for wave in (["employees", "guides", "customers", "packages", "audit_logs"], ["schedules"], ["bookings"], ["payments"]):
        concurrently([lambda name=name: number(name) for name in wave])
    write_snapshots({name: rekey.rekeyed(name, t[name], keys[name], now) for name in DOMAIN_TABLES}, target, sid)
    reports = [rekey.load_report(name, t[name], keys[name]) for name in DOMAIN_TABLES]
    return functools.reduce(DataFrame.unionByName, reports)


def booking_edit_replay(spark: SparkSession, source: str, now: datetime = NOW, target: str | None = None) -> DataFrame:
    """Apply the back office's log of booking edits in order; refused edits change nothing.

    Writes each edit's outcome, the bookings that result and one audit row per successful edit;
    returns the bookings.
    """
    t = Tables(spark, source)
    target = target or run_dir(spark, "booking_edit_replay")
    folder = write_snapshot(ed.checked_edits(t.admin_changes, t.bookings, t.customers, t.schedules), target, "checked_edits", base=source)
    sid = folder.rsplit("snapshot-", 1)[1]
    edits = read_snapshot(spark, folder, "checked_edits")
    write_snapshot(ed.edit_outcomes(edits, t.bookings, t.payments), target, "edit_outcomes", sid, base=source)
    outcomes = read_snapshot(spark, folder, "edit_outcomes")
    write_snapshots({"bookings": ed.edited_bookings(t.bookings, outcomes, now),
                     "audit_logs": Changes(ed.edit_audit(outcomes, t.audit_logs), only_new=True)}, target, sid, base=source)
    return read_snapshot(spark, folder, "bookings")


def nightly_constraint_audit(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """List every (table, key, rule) violation and write the list as a new snapshot."""
    t = Tables(spark, source)
    found = q.violations({name: t[name] for name in DOMAIN_TABLES})
    with small_tasks(spark):
        folder = write_snapshot(found, target or run_dir(spark, "nightly_constraint_audit"), "violations")
    return spark.read.parquet(f"{folder}/violations.parquet")


def status_list_check(spark: SparkSession, source: str) -> DataFrame:
    return q.status_list_check(Tables(spark, source).bookings, PROPOSED_STATUSES)


def register_views(t: Tables, sql: str) -> list[str]:
    """Register the domain tables and the five named views that ``sql`` mentions as temporary views;
    returns their names. Views that it doesn't mention are not built."""
    views = {name: lambda name=name: t[name] for name in DOMAIN_TABLES} | {
        "availability": lambda: rep.schedule_availability(t.schedules, t.packages, t.guides, t.bookings),
        "tickets": lambda: rep.booking_details(t.bookings, t.customers, t.schedules, t.packages, t.guides),
        "summary": lambda: rep.booking_summary(t.bookings),
        "audit": lambda: audit_trail(t.audit_logs, t.employees),
        "revenue": lambda: rep.package_revenue(t.bookings, t.schedules, t.packages),
    }
    used = [name for name in views if re.search(rf"\b{name}\b", sql, re.IGNORECASE)]
    for name in used:
        views[name]().createOrReplaceTempView(name)
    return used


# A parameterised question over the named views: departures from a date with at most a
# given number of free seats, next to their package's booked revenue.
LOW_AVAILABILITY_SQL = """
SELECT a.schedule_id, a.package_id, a.tour_name_en, a.departure_date, a.capacity, a.available, r.revenue
FROM availability a LEFT JOIN revenue r ON a.package_id = r.package_id
WHERE a.departure_date >= :as_of AND a.available <= :max_free
"""


def query_views(spark: SparkSession, source: str, sql: str = LOW_AVAILABILITY_SQL,
                args: dict | None = None) -> DataFrame:
    """Run parameterised SQL over the tables and the five named views."""
    register_views(Tables(spark, source), sql)
    return spark.sql(sql, args=args if args is not None else {"as_of": AS_OF, "max_free": 5})


def write_table(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write payments unchanged as a new snapshot and return what reading it back gives."""
    payments = Tables(spark, source).payments
    folder = write_snapshot(payments, target or run_dir(spark, "write_table"), "payments")
    return read_snapshot(spark, folder, "payments")


def update_rows(spark: SparkSession, source: str, changes: DataFrame, now: datetime = NOW,
                target: str | None = None) -> DataFrame:
    """Admin edit of bookings: ``changes`` (booking_id, seq and the columns to set) replace values by key,
    the highest seq winning, with no transition rules; writes the changed bookings and one UPDATE audit row per
    changed key, and returns booking_id, status, booking_date and changed of all bookings."""
    t = Tables(spark, source)
    target = target or run_dir(spark, "update_rows")
    updated = mt.update_rows(t.bookings, changes, "booking_id", "seq").where("changed").drop("changed")
    folder = write_snapshot(Changes(updated), target, "bookings", base=source)
    after, edited = read_snapshot(spark, folder, "bookings"), changes.select("booking_id").distinct()
    done = after.join(edited.withColumn("changed", F.lit(True)), "booking_id", "left").withColumn(
        "changed", F.coalesce("changed", F.lit(False)))
    write_snapshot(Changes(update_audit(done, t.audit_logs, now), only_new=True), target, "audit_logs",
                   folder.rsplit("snapshot-", 1)[1], base=source)
    return done.select("booking_id", "status", "booking_date", "changed")


def update_audit(updated: DataFrame, audit_logs: DataFrame, now: datetime = NOW) -> DataFrame:
    """One UPDATE audit row per changed booking key."""
    last = audit_logs.select(F.coalesce(F.max("log_id"), F.lit(0))).scalar()
    changed = updated.where("changed").select(F.col("booking_id").alias("seq"), "booking_id", "status")
    return audit_rows(changed, last, F.lit("Bookings"), F.lit("UPDATE"),
                      F.concat(F.lit("BookingID="), F.col("booking_id").cast("string"), F.lit(" status="),
                               F.coalesce(F.col("status"), F.lit("NULL"))),
                      F.lit(None), F.lit("employee"), F.lit(now).cast("timestamp_ntz")).drop("seq")


def delete_rows(spark: SparkSession, source: str, keys: DataFrame, now: datetime = NOW,
                target: str | None = None) -> DataFrame:
    """Delete the packages named in ``keys`` (a package_id column) unless schedules still reference them;
    write which packages are gone and one DELETE audit row per deleted key."""
    t = Tables(spark, source)
    outcome = mt.delete_rows(t.packages, keys, "package_id", [(t.schedules, "package_id")])
    target = target or run_dir(spark, "delete_rows")
    folder = write_snapshot(outcome, target, "delete_outcomes", base=source)
    sid = folder.rsplit("snapshot-", 1)[1]
    done = spark.read.parquet(f"{folder}/delete_outcomes.parquet")
    last = t.audit_logs.select(F.coalesce(F.max("log_id"), F.lit(0))).scalar()
    deleted = done.where("deleted").select(F.col("package_id").alias("seq"), "package_id")
    audit = audit_rows(deleted, last, F.lit("TourPackages"), F.lit("DELETE"),
                       F.concat(F.lit("PackageID="), F.col("package_id").cast("string")), F.lit(None),
                       F.lit("employee"), F.lit(now).cast("timestamp_ntz")).drop("seq")
    write_snapshots({"packages": Changes(t.packages.limit(0), gone=done.where("deleted")),
                     "audit_logs": Changes(audit, only_new=True)}, target, sid, base=source)
    return done


def replace_by_key(spark: SparkSession, source: str) -> DataFrame:
    """Repeatable reload of departures: every (package, departure date) that is stored more than once
    is replaced by one freshly keyed schedule carrying the largest capacity and the lowest-id guide.
    Schedules that bookings refer to stay as they are, so no booking loses its departure.

    Returns the schedules table after the reload: ``replaced`` marks the new rows, ``in_use`` the
    repeated ones that had to stay.
    """
    t = Tables(spark, source)
    s = t.schedules
    repeated = (s.groupBy("package_id", "departure_date")
                .agg(F.count(F.lit(1)).alias("_n"), F.max("return_date").alias("return_date"),
                     F.max("total_seats").alias("total_seats"), F.min_by("guide_id", "schedule_id").alias("guide_id"))
                .where("_n > 1").drop("_n").withColumn("schedule_id", F.lit(None).cast("long")))
    key = ["package_id", "departure_date"]
    after = mt.replace_by_key(s, repeated, key, "schedule_id", t.bookings.select("schedule_id").distinct())
    stayed = repeated.select(*key, F.lit(True).alias("in_use"))
    return after.join(stayed, key, "left").select(
        *s.columns, "replaced", (F.coalesce("in_use", F.lit(False)) & ~F.col("replaced")).alias("in_use"))


def evolve_table(spark: SparkSession, older: DataFrame, name: str = "packages") -> DataFrame:
    """Bring a table stored in an older layout up to the current one (missing columns added as NULL)."""
    return mt.evolve_table(older, name)


def backfill_translations(spark: SparkSession, source: str) -> DataFrame:
    return mt.backfill_translations(Tables(spark, source).packages).select(
        "package_id", "tour_name_en", "destination_en", F.col("rule_no").cast("int").alias("rule_no"))


def backfill_images(spark: SparkSession, source: str, named: DataFrame, fallback: str = FALLBACK_IMAGE) -> DataFrame:
    """Set every package image by exact package name from ``named`` (package_id, package_name, image_url;
    for a name listed more than once the smallest package_id's entry is used), else ``fallback``."""
    p = Tables(spark, source).packages
    return mt.backfill_images(p, mt.image_mapping_by_name(named), fallback).select("package_id", "image_url", "source")


def reconcile_assets(spark: SparkSession, source: str, mapping: DataFrame, files: DataFrame | None = None,
                     asset_dir: str | None = None, min_bytes: int = 1000, base_url: str = IMAGE_URL) -> DataFrame:
    """Point packages at their mapped image files when the files exist and exceed ``min_bytes``.

    ``mapping`` names a file per package name (package_name, file_name).  Files come from
    ``files`` (file_name, length) or from listing ``asset_dir`` with Spark's binaryFile source.
    """
    p = Tables(spark, source).packages
    if files is None:
        listing = spark.read.format("binaryFile").load(asset_dir).select("path", "length")
        files = listing.select(F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"), "length")
    return mt.reconcile_assets(p, mapping, files, min_bytes, base_url).select("package_id", "package_name", "image_url",
                                                                              "asset_status")
