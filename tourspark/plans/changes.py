"""Jobs over the change feed of bookings: merging it into the stored table, and what it does to the rules."""

from __future__ import annotations

import functools
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tourspark.functions.columns import status_in
from tourspark.session import run_dir
from tourspark.sources.layers import GONE
from tourspark.sources.schemas import BOOKING_STATUSES, SPECS
from tourspark.sources.tables import Tables, changed_rows, read_table, write_commits

BOOKING = SPECS["bookings"].schema
BOOKING_VALUES = [f.name for f in BOOKING.fields if f.name != "booking_id"]
# Stored beside the columns of a changed booking, to tell older changes that arrive later.
VERSION = T.StructField("change_id", T.LongType())


def merge_changes(spark: SparkSession, source: str, feed: DataFrame, target: str) -> dict[date, str]:
    """Merge changes into the bookings of ``source``, one commit per day of ``ts``; the snapshot folder of each day.

    Only changed bookings are written, and of the stored ones only earlier changes are read.  The highest
    change_id per booking counts, so merging a change again, or a late one, alters nothing.
    """
    # At most one row per booking and day, then the newest change up to each day.
    daily = feed.withColumn("day", F.to_date("ts")).groupBy("day", "booking_id").agg(
        F.max_by(F.struct("change_id", *BOOKING_VALUES, "deleted"), "change_id").alias("now"))
    days = [r.day for r in daily.select("day").distinct().orderBy("day").collect()]
    merged = changed_rows(spark, source, "bookings", T.StructType([*BOOKING.fields, VERSION]))
    if merged is not None:
        merged = merged.select("booking_id", F.col("change_id").alias("merged"))
        daily = daily.join(merged, "booking_id", "left").where("merged IS NULL OR now.change_id > merged").drop("merged")
    before = Window.partitionBy("booking_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    newer = daily.withColumn("seen", F.max("now.change_id").over(before)).where("seen IS NULL OR now.change_id > seen")
    rows = newer.select("booking_id", *[F.col(f"now.{c}").alias(c) for c in BOOKING_VALUES], "now.change_id",
                        F.col("now.deleted").alias(GONE),
                        F.array_position(F.array(*[F.lit(d) for d in days]), F.col("day")).cast("int").alias("_commit"))
    return dict(zip(days, write_commits(rows, target, "bookings", [d.isoformat() for d in days], source))) if days else {}


def booking_change_merge(spark: SparkSession, source: str, as_of: date = date(2026, 3, 1),
                         target: str | None = None) -> DataFrame:
    """Merge the change feed of bookings in daily commits; the table as it was on the morning of ``as_of``, and as it is.

    Every commit stays readable in its own snapshot folder, and a merge that fails leaves the table as it was.
    """
    commits = merge_changes(spark, source, read_table(spark, source, "booking_changes"),
                            target or run_dir(spark, "booking_change_merge"))
    last = lambda days: commits[max(days)] if days else source
    states = {as_of.strftime("%B").lower(): last([d for d in commits if d < as_of]), "latest": last(list(commits))}
    return functools.reduce(DataFrame.unionByName, [
        read_table(spark, folder, "bookings").select(F.lit(state).alias("state"), "*") for state, folder in states.items()])


BOOKING_CHANGE_MERGE_SQL = """
WITH merged AS (
  SELECT state, arg_max(c, c.change_id) AS c FROM booking_changes c
  JOIN (VALUES ('march', TIMESTAMP '2026-03-01 00:00:00'), ('latest', TIMESTAMP '9999-01-01 00:00:00')) s(state, until)
    ON c.ts < s.until GROUP BY state, c.booking_id)
SELECT state, c.booking_id, c.customer_id, c.schedule_id, c.num_adults, c.num_children, c.booking_date, c.status
FROM merged WHERE NOT c.deleted
UNION ALL
SELECT state, b.* FROM bookings b, (VALUES ('march'), ('latest')) s(state)
WHERE NOT EXISTS (SELECT 1 FROM merged m WHERE m.state = s.state AND m.c.booking_id = b.booking_id)
"""


def violation_changes(spark: SparkSession, source: str) -> DataFrame:
    """Rule violations that the change feed of bookings brings in (``new``) or ends: table_name, key_value, rule, change.

    Only changed bookings are checked, as stored and as they end up, and the payments of those that appear or go.
    """
    t = Tables(spark, source)
    last = t.booking_changes.groupBy("booking_id").agg(
        F.max_by(F.struct("customer_id", "schedule_id", "num_adults", "status", "deleted"), "change_id").alias("now")).select("booking_id", "now.*")
    stored = t.bookings.join(last.select("booking_id"), "booking_id", "left_semi")
    checked = [c for c in last.columns if c != "deleted"]
    both = stored.select(*checked, F.lit(False).alias("after")).unionByName(
        last.where(~F.col("deleted")).select(*checked, F.lit(True).alias("after")))
    for table, key in (("customers", "customer_id"), ("schedules", "schedule_id")):
        known = t[table].select(key).distinct().withColumn(f"_{key}", F.lit(True))
        both = both.join(known, key, "left")
    missing = lambda key: F.col(key).isNotNull() & F.col(f"_{key}").isNull()
    rules = F.array(F.when(missing("customer_id") | missing("schedule_id"), "fk"),
                    F.when(~status_in("status", *BOOKING_STATUSES), "status_check"), F.when(F.col("num_adults") < 1, "party_warning"))
    broken = (both.select("booking_id", "after", F.explode(F.array_compact(rules)).alias("rule")).groupBy("booking_id", "rule")
              .agg(F.min("after").alias("only_after"), F.max("after").alias("also_after"))
              .where(F.col("only_after") == F.col("also_after")))
    appeared = (last.join(stored.select("booking_id").distinct().withColumn("_stored", F.lit(True)), "booking_id", "left")
                .where(F.col("_stored").isNull() != F.col("deleted")).select("booking_id", (~F.col("deleted")).alias("there")))
    payments = t.payments.join(appeared, "booking_id").select(
        F.lit("payments").alias("table_name"), F.col("payment_id").cast("string").alias("key_value"), F.lit("fk").alias("rule"),
        F.when(F.col("there"), "ended").otherwise("new").alias("change"))
    return broken.select(F.lit("bookings").alias("table_name"), F.col("booking_id").cast("string").alias("key_value"), "rule",
                         F.when(F.col("only_after"), "new").otherwise("ended").alias("change")).unionByName(payments).distinct()


VIOLATION_CHANGES_SQL = """
WITH last AS (SELECT arg_max(c, c.change_id) AS c FROM booking_changes c GROUP BY c.booking_id),
after AS (
  SELECT c.booking_id, c.customer_id, c.schedule_id, c.num_adults, c.status FROM last WHERE NOT c.deleted
  UNION ALL
  SELECT booking_id, customer_id, schedule_id, num_adults, status FROM bookings
  WHERE booking_id NOT IN (SELECT c.booking_id FROM last)),
states AS (
  SELECT false AS changed, booking_id, customer_id, schedule_id, num_adults, status FROM bookings
  UNION ALL SELECT true, * FROM after),
broken AS (
  SELECT changed, 'bookings' AS table_name, CAST(booking_id AS VARCHAR) AS key_value, 'fk' AS rule FROM states
  WHERE customer_id NOT IN (SELECT customer_id FROM customers) OR schedule_id NOT IN (SELECT schedule_id FROM schedules)
  UNION
  SELECT changed, 'bookings', CAST(booking_id AS VARCHAR), 'status_check' FROM states
  WHERE lower(rtrim(status)) NOT IN ('pending', 'pendingreview', 'approved', 'confirmed', 'cancelled', 'paylater')
  UNION
  SELECT changed, 'bookings', CAST(booking_id AS VARCHAR), 'party_warning' FROM states WHERE num_adults < 1
  UNION
  SELECT false, 'payments', CAST(payment_id AS VARCHAR), 'fk' FROM payments WHERE booking_id NOT IN (SELECT booking_id FROM bookings)
  UNION
  SELECT true, 'payments', CAST(payment_id AS VARCHAR), 'fk' FROM payments WHERE booking_id NOT IN (SELECT booking_id FROM after))
SELECT table_name, key_value, rule, CASE WHEN bool_and(changed) THEN 'new' ELSE 'ended' END AS change
FROM broken GROUP BY table_name, key_value, rule HAVING count(DISTINCT changed) = 1
"""
