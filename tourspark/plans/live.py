"""Streams that keep bookings and figures current in tables, micro-batch by micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tourspark.functions.columns import english_name, fold_text, is_cancelled, norm_command, party_total
from tourspark.operators.lifecycle import event_kind, fold_commands, status_code, status_name
from tourspark.operators.reports import package_revenue
from tourspark.session import run_dir
from tourspark.sources.layers import GONE, Changes
from tourspark.sources.schemas import SPECS
from tourspark.sources.tables import ResumableSnapshot, Tables, changed_rows, read_table
from tourspark.streaming.runner import stream_table, write_once
from tourspark.streaming.tables import Lookup, run_over_snapshots


def stream_booking_lifecycle(spark: SparkSession, source: str, run: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply commands as they arrive, per booking, keeping status, last seq and applied count.

    Each micro-batch writes one outcome row per command (``stale`` for redelivered or out-of-order
    ones) and the states it changed; the result is each commanded booking's final state.
    """
    run = run or run_dir(spark, "stream_booking_lifecycle")
    states = SPECS["booking_states"].schema
    stored = Lookup(spark, Tables(spark, source).bookings.select(
        "booking_id", "customer_id", F.col("status").alias("stored_status"), status_code("status").cast("int").alias("state"),
        F.lit(-1).cast("long").alias("last_seq"), F.lit(0).cast("long").alias("applied")), "booking_id", f"{run}/static/bookings")

    def handle(batch: DataFrame, before: str, snap: ResumableSnapshot) -> None:
        commands = batch.withColumn("command", norm_command("command")).persist()
        keys = commands.select("booking_id").distinct()
        met = changed_rows(spark, before, "booking_states", states)
        known = stored.rows(keys)
        if met is not None:
            met = met.drop(GONE).join(keys, "booking_id", "left_semi")
            known = met.unionByName(known.join(met, "booking_id", "left_anti"))
        known = known.persist()
        # Copies of one command may come together; the first counts.
        copy = F.row_number().over(Window.partitionBy("booking_id", "seq").orderBy("ts"))
        events = commands.withColumn("copy", copy).join(known, "booking_id", "left").withColumn(
            "stale", (F.col("seq") <= F.col("last_seq")) | (F.col("copy") > 1))
        fresh = events.where("state IS NOT NULL AND NOT stale").select("booking_id", "seq", "command", event_kind().alias("kind"))
        snap.write(_handled=fold_commands(fresh, known.select("booking_id", F.col("state").alias("state0"))))
        handled = snap.read("_handled")
        ends = handled.groupBy("booking_id").agg(
            F.max_by("state_after", "seq").alias("_state"), F.max("seq").alias("_seq"),
            F.sum((F.col("outcome") == "applied").cast("long")).alias("_applied"))
        rest = events.where("state IS NULL OR stale").select(
            "seq", "booking_id", "command", F.when(F.col("state").isNull(), "unknown_booking").otherwise("stale").alias("outcome"))
        snap.write(booking_states=Changes(known.join(ends, "booking_id").select(
                       "booking_id", "customer_id", "stored_status", F.col("_state").alias("state"), F.col("_seq").alias("last_seq"),
                       (F.col("applied") + F.col("_applied")).alias("applied"))),
                   command_outcomes=handled.select(*rest.columns).unionByName(rest))
        known.unpersist()
        commands.unpersist()

    last = run_over_snapshots(spark, stream_table(spark, source, "commands", max_files_per_trigger), run, "lifecycle", source,
                              {"booking_states": spark.createDataFrame([], states)}, handle)
    return read_table(spark, last, "booking_states").select(
        "booking_id", status_name("state", "stored_status").alias("status"), "last_seq", "applied")


BOOKED = ["booking_id", "schedule_id", "num_adults", "num_children", "status"]


def live_package_revenue(spark: SparkSession, source: str, run: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Booked revenue per package, kept right while bookings are added, edited, cancelled and deleted.

    Every change takes out what the booking counted for before and adds what it counts for now, so a
    micro-batch touches only the packages it changes.  The highest change_id per booking counts, whatever
    the order of arrival.
    """
    run = run or run_dir(spark, "live_package_revenue")
    t = Tables(spark, source)
    prices = write_once(spark, t.schedules.select("schedule_id", "package_id").join(
        t.packages.select("package_id", english_name().alias("tour_name"), "price_per_person"), "package_id"), f"{run}/static/prices")
    stored = Lookup(spark, t.bookings.select(*BOOKED), "booking_id", f"{run}/static/bookings")
    version = T.StructField("change_id", T.LongType())
    booking = SPECS["bookings"].schema

    def handle(batch: DataFrame, before: str, snap: ResumableSnapshot) -> None:
        values = [f.name for f in booking.fields if f.name != "booking_id"]
        last = batch.groupBy("booking_id").agg(F.max_by(F.struct("change_id", *values, "deleted"), "change_id").alias("now")).select(
            "booking_id", *[f"now.{c}" for c in values], "now.change_id", F.col("now.deleted").alias(GONE))
        met = changed_rows(spark, before, "bookings", T.StructType([*booking.fields, version]))
        if met is not None:
            met = met.join(last.select("booking_id"), "booking_id", "left_semi").persist()
            seen = met.select("booking_id", F.col("change_id").alias("_seen"))
            last = last.join(seen, "booking_id", "left").where("_seen IS NULL OR change_id > _seen").drop("_seen")
        last = last.persist()
        keys = last.select("booking_id")
        was = stored.rows(keys)
        if met is not None:
            was = was.join(met, "booking_id", "left_anti").unionByName(
                met.where(~F.col(GONE)).join(keys, "booking_id", "left_semi").select(*BOOKED))
        both = last.where(~F.col(GONE)).select(*BOOKED, F.lit(1).alias("sign")).unionByName(was.withColumn("sign", F.lit(-1)))
        moved = (both.where(~is_cancelled("status")).join(prices, "schedule_id").groupBy("package_id", "tour_name")
                 .agg(F.sum(party_total() * F.col("sign")).alias("more"), F.sum("sign").alias("added")))
        figures = moved.join(read_table(spark, before, "package_figures").drop("tour_name"), "package_id", "left").select(
            "package_id", "tour_name", (F.coalesce("revenue", F.lit(0)) + F.col("more")).cast("decimal(34,3)").alias("revenue"),
            (F.coalesce("booking_count", F.lit(0)) + F.col("added")).alias("booking_count"))
        snap.write(bookings=Changes(last), package_figures=Changes(figures.withColumn(GONE, F.col("booking_count") == 0)))
        for df in (last, met):
            if df is not None:
                df.unpersist()

    last = run_over_snapshots(spark, stream_table(spark, source, "booking_changes", max_files_per_trigger), run, "live_revenue", source,
                              {"package_figures": package_revenue(t.bookings, t.schedules, t.packages)}, handle)
    return read_table(spark, last, "package_figures")


def _with_actor(actions: DataFrame, history: DataFrame) -> DataFrame:
    """Audit rows with the name and role that their employee had at that moment, else the id as text."""
    then = F.array_max(F.filter("history", lambda h: h["starts"] <= F.col("log_date")))  # the latest: structs compare by start
    known = actions.join(history.withColumnRenamed("employee_id", "staff_id"), "staff_id", "left").withColumn("_then", then)
    return known.select("log_id", "log_date", "table_name", "action", "performed_by", "staff_id",
                        F.coalesce("_then.name", F.col("performed_by").cast("string")).alias("actor_name"),
                        F.col("_then.role").alias("actor_role"), F.col("_then.is_active").alias("was_active"))


def stream_staff_actions(spark: SparkSession, source: str, changes: DataFrame, run: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Audit rows with the name and role of their employee at that moment, whatever arrives first.

    ``changes`` is a stream of staff changes: employee_id, and the name, role and is_active that hold from
    ``starts`` on. Audit rows go out with the micro-batch that brings them. A change that arrives later
    rewrites only the rows that it alters.
    """
    run = run or run_dir(spark, "stream_staff_actions")
    staff, actions = SPECS["staff_history"].schema, SPECS["staff_actions"].schema
    state = F.struct("starts", "name", "role", "is_active")
    not_staff = F.coalesce(fold_text(F.trim(F.col("actor_type"))).isin("customer", "guest"), F.lit(False))
    logs = stream_table(spark, source, "audit_logs", max_files_per_trigger).select(
        F.lit(None).cast("long").alias("employee_id"), F.lit(None).cast(staff["history"].dataType.elementType).alias("state"),
        "log_id", "log_date", "table_name", "action", "performed_by", F.when(~not_staff, F.col("performed_by")).alias("staff_id"))
    rows = logs.unionByName(changes.select("employee_id", state.alias("state")), allowMissingColumns=True)

    def handle(batch: DataFrame, before: str, snap: ResumableSnapshot) -> None:
        batch = batch.persist()
        news = batch.where("employee_id IS NOT NULL").groupBy("employee_id").agg(
            F.collect_set("state").alias("_new"), F.min("state.starts").alias("_from"))
        sent = batch.where("log_id IS NOT NULL").drop("employee_id", "state")
        if news.isEmpty():
            snap.write(staff_actions=Changes(_with_actor(sent, read_table(spark, before, "staff_history"))))
        else:
            history = news.join(read_table(spark, before, "staff_history"), "employee_id", "left").select(
                "employee_id", F.array_union("_new", F.coalesce("history", F.array().cast(staff["history"].dataType))).alias("history"))
            snap.write(staff_history=Changes(history))
            history = snap.read("staff_history")
            # Only rows after the first new change can read differently now.
            touched = news.select(F.col("employee_id").alias("staff_id"), "_from")
            earlier = read_table(spark, before, "staff_actions").join(touched, "staff_id").where("log_date >= _from").drop("_from")
            shown = ["actor_name", "actor_role", "was_active"]
            was = earlier.select("log_id", F.struct(*shown).alias("_was"))
            mended = _with_actor(earlier.drop(*shown), history).join(was, "log_id").where(
                ~F.struct(*shown).eqNullSafe(F.col("_was"))).drop("_was")
            snap.write(staff_actions=Changes(_with_actor(sent, history).unionByName(mended)))
        batch.unpersist()

    last = run_over_snapshots(spark, rows, run, "staff_actions", source, {
        "staff_history": spark.createDataFrame([], staff), "staff_actions": spark.createDataFrame([], actions)}, handle)
    return read_table(spark, last, "staff_actions").drop("staff_id")


LIVE_PACKAGE_REVENUE_SQL = """
WITH last AS (SELECT arg_max(c, c.change_id) AS c FROM booking_changes c GROUP BY c.booking_id),
b AS (
  SELECT c.schedule_id, c.num_adults, c.num_children, c.status FROM last WHERE NOT c.deleted
  UNION ALL
  SELECT schedule_id, num_adults, num_children, status FROM bookings WHERE booking_id NOT IN (SELECT c.booking_id FROM last))
SELECT p.package_id, coalesce(p.tour_name_en, p.package_name) AS tour_name,
       CAST(sum(b.num_adults * p.price_per_person + b.num_children * p.price_per_person * 0.5) AS DECIMAL(34,3)) AS revenue,
       count(*) AS booking_count
FROM b JOIN schedules s ON b.schedule_id = s.schedule_id JOIN packages p ON s.package_id = p.package_id
WHERE lower(rtrim(b.status)) <> 'cancelled' GROUP BY ALL
"""
