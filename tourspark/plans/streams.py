"""Streaming jobs: each runs its stream over all available input, then returns the sink's final result.

Static inputs a stream joins against are computed once and written to the
run folder first, so micro-batches read a materialised table instead of
re-running its plan; large ones are bucketed on the join key like the stream's
state, so a micro-batch shuffles only its own rows.  Checkpoints live in the run
folder; running a job again with the same ``run`` folder resumes from its checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tourspark.functions.columns import (english_name, is_cancelled, norm_email, party_total, rounded_total,
                                         status_in)
from tourspark.operators.audit import with_actor_names
from tourspark.operators.intake import (NEW_SCHEDULE_SEATS, admit_bookings, assign_ids, checkout_forms,
                                        normalize_registrations, registered_customers, return_date)
from tourspark.plans import NOW
from tourspark.session import run_dir
from tourspark.sources.schemas import BOOKING_EXTRAS_SCHEMA, SPECS
from tourspark.sources.tables import Tables
from tourspark.streaming import stateful as st
from tourspark.streaming.runner import (exists, latest_rows, newest, record_total, run_append, run_batches,
                                        run_updates, running_total, stream_table, use_rocksdb_state, write_once,
                                        written_before)


def _static(spark: SparkSession, df: DataFrame, run: str, name: str) -> DataFrame:
    """A static input, written once per run folder so that restarts see the same rows."""
    return write_once(spark, df, f"{run}/static/{name}")


def _static_bucketed(spark: SparkSession, df: DataFrame, run: str, name: str, key: str) -> DataFrame:
    """A static input written once per run folder as a table bucketed and sorted on ``key``.

    The bucket count equals the shuffle partitions, which a new stream also takes as its
    state partition count, so a micro-batch joined to this table on ``key`` is the only
    side shuffled: the stored rows are read in place, bucket by bucket.
    """
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = f"{run}/static/{name}_buckets{n}"
    table = f"{name}_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet "
              f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {n} BUCKETS LOCATION '{path}'")
    if not exists(spark, f"{path}/_SUCCESS"):
        df.write.insertInto(table)
    return spark.table(table)


def stream_package_revenue(spark: SparkSession, source: str, run: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-package booked revenue and counts kept current as bookings arrive."""
    run = run or run_dir(spark, "stream_package_revenue")
    t = Tables(spark, source)
    dim = _static(spark, t.schedules.select("schedule_id", "package_id").join(
        t.packages.select("package_id", "package_name", "tour_name_en", "price_per_person"), "package_id"), run, "dim")
    bookings = stream_table(spark, source, "bookings", max_files_per_trigger)
    agg = (bookings.where(~is_cancelled("status")).join(dim, "schedule_id")
           .groupBy("package_id", english_name().alias("tour_name"))
           .agg(F.sum(party_total()).cast("decimal(34,3)").alias("revenue"), F.count(F.lit(1)).alias("booking_count")))
    run_updates(agg, f"{run}/sink", f"{run}/checkpoint", f"package_revenue_{abs(hash(run))}")
    schema = T.StructType([T.StructField("package_id", T.LongType()), T.StructField("tour_name", T.StringType()),
                           T.StructField("revenue", T.DecimalType(34, 3)), T.StructField("booking_count", T.LongType())])
    return latest_rows(spark, f"{run}/sink", ["package_id"], schema)


def stream_seat_availability(spark: SparkSession, source: str, run: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Free seats per schedule kept current as bookings arrive."""
    run = run or run_dir(spark, "stream_seat_availability")
    t = Tables(spark, source)
    seats = _static(spark, t.schedules.select("schedule_id", "total_seats"), run, "seats")
    bookings = stream_table(spark, source, "bookings", max_files_per_trigger)
    taken = F.when(is_cancelled("status"), F.lit(0)).otherwise(F.col("num_adults") + F.col("num_children"))
    agg = (bookings.join(seats, "schedule_id", "left").groupBy("schedule_id", "total_seats")
           .agg(F.sum(taken).cast("long").alias("seats")))
    run_updates(agg, f"{run}/sink", f"{run}/checkpoint", f"seat_availability_{abs(hash(run))}",
                finish=lambda b: b.select("schedule_id", "seats",
                                          (F.col("total_seats") - F.col("seats")).cast("long").alias("available")))
    schema = T.StructType([T.StructField("schedule_id", T.LongType()), T.StructField("seats", T.LongType()),
                           T.StructField("available", T.LongType())])
    return latest_rows(spark, f"{run}/sink", ["schedule_id"], schema)


def stream_booking_summary(spark: SparkSession, source: str, run: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The one-row status summary kept current over the bookings stream."""
    run = run or run_dir(spark, "stream_booking_summary")
    bookings = stream_table(spark, source, "bookings", max_files_per_trigger)

    def n(status):
        return F.sum(F.when(status_in("status", status), 1).otherwise(0)).cast("long")
    agg = (bookings.withColumn("_one", F.lit(0)).groupBy("_one")
           .agg(F.count(F.lit(1)).alias("total_bookings"), n("Pending").alias("pending"),
                n("Confirmed").alias("confirmed"), n("Cancelled").alias("cancelled")))
    run_updates(agg, f"{run}/sink", f"{run}/checkpoint", f"booking_summary_{abs(hash(run))}")
    schema = T.StructType([T.StructField("_one", T.IntegerType()), T.StructField("total_bookings", T.LongType()),
                           T.StructField("pending", T.LongType()), T.StructField("confirmed", T.LongType()),
                           T.StructField("cancelled", T.LongType())])
    latest = latest_rows(spark, f"{run}/sink", ["_one"], schema)
    empty = spark.createDataFrame([(1, 0, None, None, None)], "_p int, total_bookings long, pending long, "
                                                              "confirmed long, cancelled long")
    both = latest.select(F.lit(0).alias("_p"), "total_bookings", "pending", "confirmed", "cancelled").unionByName(empty)
    return both.agg(F.min_by(F.struct("total_bookings", "pending", "confirmed", "cancelled"), "_p").alias("r")).select("r.*")


def stream_audit_trail(spark: SparkSession, source: str, run: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Each appended audit row with the acting employee's name, written exactly once."""
    run = run or run_dir(spark, "stream_audit_trail")
    employees = _static(spark, Tables(spark, source).employees.select("employee_id", "full_name"), run, "employees")
    logs = stream_table(spark, source, "audit_logs", max_files_per_trigger)
    named = with_actor_names(logs, employees).select("log_id", "table_name", "action", "performed_by",
                                                     "performed_by_name", "details", "log_date")
    run_append(named, f"{run}/sink", f"{run}/checkpoint", f"audit_trail_{abs(hash(run))}")
    return spark.read.schema(named.schema).parquet(f"{run}/sink")


def _append_with_ids(spark: SparkSession, run: str, batch: DataFrame, batch_id: int, accepted, base: int,
                     id_col: str, rows_name: str, build) -> None:
    """Write a micro-batch's outcomes and its accepted rows with ids continuing the previous batches'."""
    batch = batch.persist()
    try:
        # Several stages read the batch side by side. Those that find no copy yet would run the stream's state again.
        batch.count()
        before = running_total(spark, f"{run}/sink/progress", batch_id)
        taken = batch.where(accepted)
        ranked = assign_ids(taken, F.lit(base + before), name=id_col).persist()
        (batch.join(ranked.select("seq", id_col), "seq", "left")
         .write.mode("append").parquet(f"{run}/sink/outcomes/batch={batch_id}"))
        build(ranked).write.mode("append").parquet(f"{run}/sink/{rows_name}/batch={batch_id}")
        record_total(spark, f"{run}/sink/progress", batch_id, before + ranked.count())
        ranked.unpersist()
    finally:
        batch.unpersist()


ADMITTED = ("seq long, schedule_id long, customer_id long, num_adults int, num_children int, party int, "
            "free_before long, outcome string, booking_id long")
SEATS_LEFT = "schedule_id long, last_seq long, free long"


def _entry_seats(batch: DataFrame, seats: DataFrame, left: DataFrame, redo: DataFrame | None) -> DataFrame:
    """Free seats of each schedule in ``batch`` just before the first request to be decided."""
    entry = (seats.join(batch.select("schedule_id").distinct(), "schedule_id", "left_semi")
             .join(left.select("schedule_id", "free"), "schedule_id", "left")
             .withColumn("free", F.coalesce("free", "state0")))
    if redo is not None:
        first = redo.groupBy("schedule_id").agg(F.min_by("free_before", "seq").alias("_then"))
        entry = entry.join(first, "schedule_id", "left").withColumn("free", F.coalesce("_then", "free"))
    return entry.select("schedule_id", F.col("free").alias("total_seats"))


def stream_booking_admission(spark: SparkSession, source: str, run: str | None = None,
                             max_files_per_trigger: int | None = None, now=NOW) -> DataFrame:
    """Admit member requests as they arrive, keeping each schedule's free seats between micro-batches.

    Each micro-batch runs the batch admission from the seats left, so a flash-sale schedule is
    split over tasks there too.  When a request arrives after later ones of its schedule, those are decided
    again from that point, and the newest row per request counts: the result equals
    handling all requests in seq order, however they arrive.  Accepted requests become Pending bookings with
    ids after the current maximum; one that loses its seats to a late request is set to Cancelled.  A
    restart resumes from the checkpoint without admitting a handled request again.
    """
    run = run or run_dir(spark, "stream_booking_admission")
    t = Tables(spark, source)
    booked = (t.bookings.where(~is_cancelled("status")).groupBy("schedule_id")
              .agg(F.sum(F.col("num_adults") + F.col("num_children")).cast("long").alias("_booked")))
    seats = _static(spark, t.schedules.select("schedule_id", "total_seats").join(booked, "schedule_id", "left")
                    .select("schedule_id", (F.col("total_seats") - F.coalesce(F.col("_booked"), F.lit(0)))
                            .cast("long").alias("state0")), run, "free_seats")
    customers = _static(spark, t.customers.select("customer_id").distinct(), run, "customers")
    top = _static(spark, t.bookings.select(F.coalesce(F.max("booking_id"), F.lit(0)).alias("id")), run, "last_booking")
    requests = stream_table(spark, source, "booking_requests", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.select("seq", "schedule_id", "customer_id", "num_adults", "num_children",
                           F.lit(None).cast("string").alias("was"), F.lit(None).cast("long").alias("booking_id")).persist()
        left = written_before(spark, f"{run}/sink/seats", batch_id, SEATS_LEFT).groupBy("schedule_id").agg(
            F.max_by("free", "batch").alias("free"), F.max("last_seq").alias("last_seq"))
        late = (new.groupBy("schedule_id").agg(F.min("seq").alias("_from")).join(left, "schedule_id")
                .where(F.col("_from") < F.col("last_seq")).select("schedule_id", "_from"))
        todo, redo = new, None
        if not late.isEmpty():  # only then are handled requests read again
            handled = written_before(spark, f"{run}/sink/outcomes", batch_id, ADMITTED).join(late, "schedule_id")
            redo = newest(handled.where(F.col("seq") > F.col("_from")).drop("_from"), ["seq"])
            todo = new.unionByName(redo.select(*[c for c in new.columns if c != "was"], F.col("outcome").alias("was")))
        decided = admit_bookings(todo, t.bookings.limit(0), _entry_seats(new, seats, left, redo), customers)
        accepted = F.col("outcome") == "accepted"
        judged = decided.select("seq", "party", "free_before", "outcome").join(todo, "seq").persist()
        count = f"{run}/sink/progress"
        before = running_total(spark, count, batch_id)
        fresh = judged.where(accepted & F.col("booking_id").isNull()).select("seq")
        ids = assign_ids(fresh, top.select("id").scalar() + F.lit(before), name="_new_id").persist()
        rows = judged.join(ids, "seq", "left").withColumn("booking_id", F.coalesce("booking_id", "_new_id"))
        rows.select(*[f.name for f in T._parse_datatype_string(ADMITTED)]).write.mode("append").parquet(
            f"{run}/sink/outcomes/batch={batch_id}")
        changed = rows.where(accepted != F.coalesce(F.col("was") == "accepted", F.lit(False)))
        changed.select("booking_id", "customer_id", "schedule_id", "num_adults",
                       F.coalesce(F.col("num_children"), F.lit(0)).alias("num_children"),
                       F.lit(now).cast("timestamp_ntz").alias("booking_date"),
                       F.when(accepted, F.lit("Pending")).otherwise(F.lit("Cancelled")).alias("status")
                       ).write.mode("append").parquet(f"{run}/sink/bookings/batch={batch_id}")
        after = F.col("free_before") - F.when(accepted, F.col("party")).otherwise(F.lit(0))
        (judged.where(F.col("free_before").isNotNull()).groupBy("schedule_id")
         .agg(F.max("seq").alias("last_seq"), F.max_by(after, "seq").alias("free"))
         .write.mode("append").parquet(f"{run}/sink/seats/batch={batch_id}"))
        record_total(spark, count, batch_id, before + ids.count())
        for df in (new, judged, ids):
            df.unpersist()

    run_batches(requests, f"{run}/checkpoint", f"admission_{abs(hash(run))}", handle)
    return latest_rows(spark, f"{run}/sink/outcomes", ["seq"], T._parse_datatype_string(
        "seq long, schedule_id long, party int, outcome string"))


def admitted_bookings(spark: SparkSession, run: str) -> DataFrame:
    """The bookings that the admission stream of folder ``run`` has made, each in its newest state."""
    return latest_rows(spark, f"{run}/sink/bookings", ["booking_id"], SPECS["bookings"].schema)


GUEST_CHANGES = ("email_norm string, customer_id long, is_new boolean, name string, name_seq long, phone string, "
                 "phone_seq long")
SCHEDULES_OPENED = "schedule_id long, package_id long, departure_date date, return_date date, total_seats int"
GUEST_FORMS = ("seq long, outcome string, reason string, num_adults int, num_children int, new_customer boolean, "
               "new_schedule boolean, customer_id long, schedule_id long")


def stream_guest_checkout(spark: SparkSession, source: str, run: str | None = None,
                          max_files_per_trigger: int | None = None, now=NOW) -> DataFrame:
    """Handle guest forms as they arrive; guests and departures met in earlier micro-batches are recognised.

    Each accepted form gives a Pending booking, an open payment and a row of extras.  A new id is the
    highest one stored before plus the seq of the form that was first to need it: seqs are unique, so no counter is
    shared between micro-batches and a replay gives the same ids.
    """
    run = run or run_dir(spark, "stream_guest_checkout")
    t = Tables(spark, source)
    guests = _static(spark, t.customers.groupBy(norm_email("email").alias("email_norm"))
                     .agg(F.min("customer_id").alias("held_customer")), run, "guests")
    trips = _static(spark, t.schedules.groupBy("package_id", F.col("departure_date").alias("travel"))
                    .agg(F.min("schedule_id").alias("held_schedule")), run, "trips")
    tops = {table: _static(spark, t[table].select(F.coalesce(F.max(key), F.lit(0)).alias("id")), run, f"last_{key}")
            for table, key in (("customers", "customer_id"), ("schedules", "schedule_id"), ("bookings", "booking_id"),
                               ("payments", "payment_id"))}
    forms = stream_table(spark, source, "guest_requests", max_files_per_trigger)

    def next_id(table: str, seq: str = "seq"):
        return tops[table].select("id").scalar() + F.lit(1) + F.col(seq)

    def handle(batch: DataFrame, batch_id: int) -> None:
        def append(df: DataFrame, name: str) -> None:
            df.write.mode("append").parquet(f"{run}/sink/{name}/batch={batch_id}")

        checked = checkout_forms(batch, t.packages).persist()
        accepted = checked.where(F.col("outcome") == "accepted")
        met = (written_before(spark, f"{run}/sink/customers", batch_id, GUEST_CHANGES).where("is_new")
               .groupBy("email_norm").agg(F.min("customer_id").alias("met_customer")))
        phone_seq = F.when(F.col("phone_norm") != "", F.col("seq"))
        people = (accepted.groupBy("email_norm")
                  .agg(F.max_by("name", "seq").alias("name"), F.max("seq").alias("name_seq"),
                       F.max_by("phone_norm", phone_seq).alias("phone"), F.max(phone_seq).alias("phone_seq"),
                       F.min("seq").alias("_first"))
                  .join(guests, "email_norm", "left").join(met, "email_norm", "left")
                  .withColumn("customer_id", F.coalesce("held_customer", "met_customer", next_id("customers", "_first")))
                  .withColumn("is_new", F.col("held_customer").isNull())
                  .select(*[f.name for f in T._parse_datatype_string(GUEST_CHANGES)]).persist())
        opened = (written_before(spark, f"{run}/sink/schedules", batch_id, SCHEDULES_OPENED)
                  .groupBy("package_id", F.col("departure_date").alias("travel"))
                  .agg(F.min("schedule_id").alias("met_schedule")))
        departures = (accepted.groupBy("package_id", "travel")
                      .agg(F.min("seq").alias("_first"), F.any_value("duration_days").alias("duration_days"))
                      .join(trips, ["package_id", "travel"], "left").join(opened, ["package_id", "travel"], "left")
                      .withColumn("schedule_id", F.coalesce("held_schedule", "met_schedule", next_id("schedules", "_first")))
                      .persist())
        done = (accepted.join(people.select("email_norm", "customer_id", F.col("is_new").alias("new_customer")), "email_norm")
                .join(departures.select("package_id", "travel", "schedule_id",
                                        F.col("held_schedule").isNull().alias("new_schedule")), ["package_id", "travel"])
                .withColumn("booking_id", next_id("bookings")).persist())
        append(people, "customers")
        append(departures.where(F.coalesce("held_schedule", "met_schedule").isNull()).select(
            "schedule_id", "package_id", F.col("travel").alias("departure_date"),
            return_date("travel").alias("return_date"), F.lit(NEW_SCHEDULE_SEATS).alias("total_seats")), "schedules")
        stamp = F.lit(now).cast("timestamp_ntz")
        append(done.select("booking_id", "customer_id", "schedule_id", "num_adults", "num_children",
                           stamp.alias("booking_date"), F.lit("Pending").alias("status")), "bookings")
        append(done.join(t.packages.select("package_id", "price_per_person"), "package_id").select(
            next_id("payments").alias("payment_id"), "booking_id", rounded_total().alias("amount"),
            stamp.alias("payment_date"), F.lit(None).cast("string").alias("payment_method"),
            F.lit("Pending").alias("status")), "payments")
        append(done.select(*[f.name for f in BOOKING_EXTRAS_SCHEMA.fields]), "booking_extras")
        party = ["num_adults", "num_children"]
        append(checked.drop(*party).join(done.select("seq", *party, "new_customer", "new_schedule", "customer_id",
                                                     "schedule_id"), "seq", "left")
               .select(*[f.name for f in T._parse_datatype_string(GUEST_FORMS)]), "forms")
        for df in (checked, people, departures, done):
            df.unpersist()

    run_batches(forms, f"{run}/checkpoint", f"guest_checkout_{abs(hash(run))}", handle)
    return latest_rows(spark, f"{run}/sink/forms", ["seq"], T._parse_datatype_string(GUEST_FORMS))


def guest_changes(spark: SparkSession, run: str) -> DataFrame:
    """What the guest checkout stream of folder ``run`` learnt about each guest, whatever the order of arrival: the name
    of their highest-seq form and the phone of the highest-seq form that gives one."""
    rows = written_before(spark, f"{run}/sink/customers", 2 ** 62, GUEST_CHANGES)
    return rows.groupBy("customer_id").agg(
        F.any_value("email_norm").alias("email_norm"), F.max_by("name", "name_seq").alias("name"),
        F.max_by("phone", "phone_seq").alias("phone"), F.any_value("is_new").alias("is_new"))


def stream_registration_intake(spark: SparkSession, source: str, run: str | None = None,
                               max_files_per_trigger: int | None = None, now=NOW) -> DataFrame:
    """Register sign-ups as they arrive; emails seen in earlier micro-batches stay in state.

    Registered sign-ups are appended as customers with ids after the current maximum
    customer id.  The result doesn't depend on arrival order: a sign-up with a lower seq that
    arrives later replaces the one registered before, and readers take the newest row per
    sign-up here and per email in :func:`signed_up_customers`.
    """
    run = run or run_dir(spark, "stream_registration_intake")
    use_rocksdb_state(spark)
    t = Tables(spark, source)
    held = _static_bucketed(spark, t.customers.select(norm_email("email").alias("email_norm")).distinct(), run,
                            "held_emails", "email_norm")
    base = t.customers.select(F.coalesce(F.max("customer_id"), F.lit(0))).collect()[0][0]
    regs = stream_table(spark, source, "registrations", max_files_per_trigger)
    events = (normalize_registrations(regs).drop("ts")
              .join(held.withColumn("held", F.lit(True)), "email_norm", "left")
              .withColumn("held", F.coalesce(F.col("held"), F.lit(False))))
    outcomes = events.groupBy("email_norm").transformWithState(
        st.RegistrationProcessor(), st.REGISTRATION_OUT, "Append", "None")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _append_with_ids(spark, run, batch, batch_id, F.col("outcome") == "registered", base, "customer_id",
                         "customers", lambda ranked: registered_customers(ranked, now))

    run_batches(outcomes, f"{run}/checkpoint", f"registration_{abs(hash(run))}", handle)
    return latest_rows(spark, f"{run}/sink/outcomes", ["seq"], T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("email_norm", T.StringType()),
        T.StructField("outcome", T.StringType())]))


def signed_up_customers(spark: SparkSession, run: str) -> DataFrame:
    """The customers that the sign-up stream of folder ``run`` has registered, one per email."""
    return latest_rows(spark, f"{run}/sink/customers", ["email"], SPECS["customers"].schema)
