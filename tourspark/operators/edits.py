"""Replaying a log of booking inserts, updates and deletes without replaying it row by row.

Whether an edit is well formed depends on its own row only, and a booking exists from the
moment it is stored or inserted until its first valid deletion.  So an edit's outcome follows
from two numbers per booking, the seq that made it and the seq that removed it, and the
values it ends with are those of its last successful update.  Every step is a join or an
aggregate on the booking; a booking edited very often is never gathered in one place.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourspark.functions.columns import canonical_status, strip_ws
from tourspark.operators.audit import audit_rows
from tourspark.operators.ranking import seq_rank
from tourspark.sources.layers import Changes

OPERATIONS = ["insert", "update", "delete"]
EDITED = ["customer_id", "schedule_id", "num_adults", "num_children", "status"]


def _whole_number(c: str, default: int) -> Column:
    """A typed whole number: ``default`` where it is blank, NULL where it isn't a whole number."""
    text = strip_ws(c)
    number = F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast("int"))
    return F.when(F.coalesce(text, F.lit("")) == "", F.lit(default)).otherwise(number)


def checked_edits(changes: DataFrame, bookings: DataFrame, customers: DataFrame, schedules: DataFrame) -> DataFrame:
    """Edits with typed values, ``fault`` (what is wrong with the row itself, or NULL), and the new id
    of every insert that succeeds: these count up from the highest booking id, by seq."""
    status = F.when(F.coalesce(strip_ws("status"), F.lit("")) == "", F.lit("Pending")).otherwise(
        canonical_status(strip_ws("status")))
    typed = changes.select("seq", "ts", "employee_id", "operation", "booking_id", "customer_id", "schedule_id",
                           _whole_number("num_adults", 1).alias("num_adults"),
                           _whole_number("num_children", 0).alias("num_children"), status.alias("status"))
    known = (typed.join(customers.select("customer_id", F.lit(True).alias("_customer")), "customer_id", "left")
             .join(schedules.select("schedule_id", F.lit(True).alias("_schedule")), "schedule_id", "left"))
    writes = F.col("operation").isin("insert", "update")
    fault = (F.when(~F.col("operation").isin(OPERATIONS), F.lit("unknown_operation"))
             .when(writes & (F.col("num_adults").isNull() | F.col("num_children").isNull()), F.lit("bad_number"))
             .when(writes & F.col("status").isNull(), F.lit("bad_status"))
             .when(writes & F.col("_customer").isNull(), F.lit("unknown_customer"))
             .when(writes & F.col("_schedule").isNull(), F.lit("unknown_schedule")))
    judged = known.withColumn("fault", fault).drop("_customer", "_schedule")
    top = bookings.select(F.coalesce(F.max("booking_id"), F.lit(0))).scalar()
    new = seq_rank(judged.where("operation = 'insert' AND fault IS NULL").select("seq")).select(
        "seq", (top + F.col("rank")).alias("new_id"))
    return judged.join(new, "seq", "left").withColumn(
        "booking_id", F.when(F.col("operation") == "insert", F.col("new_id")).otherwise(F.col("booking_id"))).drop("new_id")


def edit_outcomes(edits: DataFrame, bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Checked edits with ``outcome`` (applied or failed) and the ``reason`` of a failure."""
    named = edits.select("booking_id").where("booking_id IS NOT NULL").distinct()
    stored = bookings.select("booking_id").join(named, "booking_id", "left_semi").withColumn("born", F.lit(None).cast("long"))
    inserted = edits.where("operation = 'insert' AND fault IS NULL").select("booking_id", F.col("seq").alias("born"))
    paid = payments.select("booking_id").join(named, "booking_id", "left_semi").distinct().withColumn("_paid", F.lit(True))
    lives = stored.unionByName(inserted).join(paid, "booking_id", "left").withColumn("_exists", F.lit(True))
    after_birth = F.col("born").isNull() | (F.col("seq") > F.col("born"))
    died = (edits.where("operation = 'delete'").join(lives.where(F.col("_paid").isNull()), "booking_id")
            .where(after_birth).groupBy("booking_id").agg(F.min("seq").alias("_died")))
    joined = edits.join(lives.join(died, "booking_id", "left"), "booking_id", "left")
    there = F.col("_exists").isNotNull() & after_birth & (F.col("_died").isNull() | (F.col("seq") <= F.col("_died")))
    reason = (F.when(F.col("fault").isNotNull(), F.col("fault"))
              .when((F.col("operation") != "insert") & ~there, F.lit("unknown_booking"))
              .when((F.col("operation") == "delete") & F.col("_paid").isNotNull(), F.lit("has_payments")))
    return joined.select(*edits.drop("fault").columns, reason.alias("reason")).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("applied")).otherwise(F.lit("failed")))


def edited_bookings(bookings: DataFrame, outcomes: DataFrame, now: datetime) -> Changes:
    """What successful edits change in the bookings."""
    done = outcomes.where("outcome = 'applied'")
    last = done.groupBy("booking_id").agg(
        F.max_by(F.struct("operation", *EDITED), "seq").alias("_last"),
        F.max(F.col("operation") == "insert").alias("_new"))
    last = last.where("NOT _new OR _last.operation <> 'delete'")
    edited = [F.col(f"_last.{c}").alias(c) for c in EDITED]
    changed = bookings.select("booking_id", "booking_date").join(last.where("_last.operation <> 'delete'"), "booking_id").select(
        "booking_id", "booking_date", *edited)
    added = last.where("_new").select("booking_id", F.lit(now).cast("timestamp_ntz").alias("booking_date"), *edited)
    return Changes(changed.unionByName(added).select(*bookings.columns), gone=last.where("_last.operation = 'delete'"))


def edit_audit(outcomes: DataFrame, audit_logs: DataFrame) -> DataFrame:
    """One INSERT, UPDATE or DELETE log row per successful edit, by the employee who made it."""
    last = audit_logs.select(F.coalesce(F.max("log_id"), F.lit(0))).scalar()
    return audit_rows(outcomes.where("outcome = 'applied'"), last, F.lit("Bookings"), F.upper("operation"),
                      F.concat(F.lit("BookingID="), F.col("booking_id").cast("string")), F.col("employee_id"),
                      F.lit("employee"), F.col("ts")).drop("seq")
