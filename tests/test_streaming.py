"""Streams equal their batch twins across several micro-batches and a restart from the checkpoint;
stored stream inputs are read in place, bucketed on the join key."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, duck_views, rows_of_spark, sf_dir
from tourspark.operators import audit, intake, reports
from tourspark.plans import live, streams
from tourspark.sources.tables import Tables

TABLES = ["customers", "employees", "guides", "packages", "schedules", "bookings", "payments", "audit_logs",
          "commands", "booking_requests", "guest_requests", "registrations"]


@pytest.fixture(scope="module")
def split_source(spark):
    """A copy of the sf0.001 tables where each streamed table is a folder of four files in key order."""
    folder = tempfile.mkdtemp(prefix="stream-src-", dir="/tmp")
    t = Tables(spark, sf_dir("sf0.001"))
    order = {"bookings": "booking_id", "audit_logs": "log_id", "commands": "seq", "booking_requests": "seq",
             "guest_requests": "seq", "registrations": "seq"}
    for name in TABLES:
        df = t[name]
        if name in order:
            bounds = df.select(F.min(order[name]), F.max(order[name])).collect()[0]
            lo, hi = bounds[0], bounds[1]
            step = (hi - lo) // 4 + 1
            for i in range(4):
                part = df.where((F.col(order[name]) >= lo + i * step) & (F.col(order[name]) < lo + (i + 1) * step))
                part.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))
        else:
            df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _same(a, b, cols):
    assert rows_of_spark(a, cols) == rows_of_spark(b, cols)


def test_package_revenue_stream_equals_batch(spark, split_source):
    t = Tables(spark, split_source)
    got = streams.stream_package_revenue(spark, split_source, max_files_per_trigger=1)
    _same(got, reports.package_revenue(t.bookings, t.schedules, t.packages), got.columns)


def test_seat_stream_and_summary_equal_batch(spark, split_source):
    t = Tables(spark, split_source)
    got = streams.stream_seat_availability(spark, split_source, max_files_per_trigger=2)
    booked = t.bookings.groupBy("schedule_id").agg(
        F.sum(F.when(F.lower(F.rtrim("status")) == "cancelled", 0).otherwise(F.col("num_adults") + F.col("num_children")))
        .cast("long").alias("seats"))
    want = booked.join(t.schedules, "schedule_id").select(
        "schedule_id", "seats", (F.col("total_seats") - F.col("seats")).alias("available"))
    _same(got, want, ["schedule_id", "seats", "available"])
    summary = streams.stream_booking_summary(spark, split_source, max_files_per_trigger=1)
    _same(summary, reports.booking_summary(t.bookings), summary.columns)


def test_audit_stream_equals_batch(spark, split_source):
    t = Tables(spark, split_source)
    got = streams.stream_audit_trail(spark, split_source, max_files_per_trigger=1)
    want = audit.audit_trail(t.audit_logs, t.employees).drop("position")
    _same(got, want, got.columns)


def test_live_revenue_follows_edits_cancellations_and_restarts(spark, tmp_path):
    folder = sf_dir("sf0.001")
    source, run = str(tmp_path / "source"), str(tmp_path / "run")
    os.makedirs(source)
    for name in ("bookings", "schedules", "packages"):
        os.symlink(f"{folder}/{name}.parquet", f"{source}/{name}.parquet")
    feed = Tables(spark, folder).booking_changes
    # Later changes first, so that some arrive after newer ones of their booking; then the rest after a restart.
    for part in (feed.where("change_id % 3 = 2").repartition(2), feed.where("change_id % 3 < 2").repartition(2)):
        part.write.mode("append").parquet(f"{source}/booking_changes.parquet")
        got = live.live_package_revenue(spark, source, run=run, max_files_per_trigger=1)
    assert_same(got, duck_views(folder), live.LIVE_PACKAGE_REVENUE_SQL)


def test_admission_stream_equals_batch(spark, split_source):
    t = Tables(spark, split_source)
    got = streams.stream_booking_admission(spark, split_source, max_files_per_trigger=1)
    want = intake.admit_bookings(t.booking_requests, t.bookings, t.schedules, t.customers)
    _same(got, want, ["seq", "schedule_id", "party", "outcome"])


def test_registration_stream_equals_batch(spark, split_source):
    t = Tables(spark, split_source)
    got = streams.stream_registration_intake(spark, split_source, max_files_per_trigger=1)
    want = intake.register_customers(t.registrations, t.customers)
    _same(got, want, ["seq", "email_norm", "outcome"])


def test_admission_stream_appends_bookings_with_consecutive_ids(spark, split_source):
    run = tempfile.mkdtemp(prefix="stream-run-", dir="/tmp")
    t = Tables(spark, split_source)
    out = streams.stream_booking_admission(spark, split_source, run=run, max_files_per_trigger=1)
    booked = spark.read.parquet(f"{run}/sink/bookings")
    accepted = out.where("outcome = 'accepted'").select("seq")
    top = t.bookings.agg(F.max("booking_id")).collect()[0][0]
    ids = sorted(r.booking_id for r in booked.collect())
    assert ids == list(range(top + 1, top + 1 + accepted.count()))
    written = spark.read.parquet(f"{run}/sink/outcomes")
    by_seq = [r.booking_id for r in written.where("outcome = 'accepted'").orderBy("seq").collect()]
    assert by_seq == ids


def test_revenue_stream_resumes_without_double_counting(spark, split_source):
    t = Tables(spark, split_source)
    run = tempfile.mkdtemp(prefix="stream-run-", dir="/tmp")
    part_dir = os.path.join(split_source, "bookings.parquet")
    files = sorted((f for f in os.listdir(part_dir) if f.endswith(".parquet")),
                   key=lambda f: os.path.getmtime(os.path.join(part_dir, f)))
    partial = tempfile.mkdtemp(prefix="stream-partial-", dir="/tmp")
    for name in TABLES:
        if name != "bookings":
            os.symlink(os.path.join(split_source, f"{name}.parquet"), os.path.join(partial, f"{name}.parquet"))
    os.makedirs(os.path.join(partial, "bookings.parquet"))
    for f in files[:3]:
        os.link(os.path.join(part_dir, f), os.path.join(partial, "bookings.parquet", f))
    streams.stream_package_revenue(spark, partial, run=run, max_files_per_trigger=1).count()
    # Restart on the same checkpoint: the first files are not counted again.
    streams.stream_package_revenue(spark, partial, run=run, max_files_per_trigger=1).count()
    for f in files[3:]:
        os.link(os.path.join(part_dir, f), os.path.join(partial, "bookings.parquet", f))
    got = streams.stream_package_revenue(spark, partial, run=run, max_files_per_trigger=1)
    _same(got, reports.package_revenue(t.bookings, t.schedules, t.packages), got.columns)


def test_bucketed_static_input_is_read_in_place(spark):
    """A join on the bucket key shuffles only the other side; the same run folder gives the same table."""
    run = tempfile.mkdtemp(prefix="bucketed-", dir="/tmp")
    book = Tables(spark, sf_dir("sf0.001")).bookings.select("booking_id", "customer_id")
    stored = streams._static_bucketed(spark, book, run, "bookings", "booking_id")
    probe = Tables(spark, sf_dir("sf0.001")).commands.select("seq", "booking_id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        joined = probe.join(stored, "booking_id", "left")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
        assert "Bucketed: true" in plan
        assert joined.count() == probe.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    again = streams._static_bucketed(spark, book.limit(0), run, "bookings", "booking_id")
    assert rows_of_spark(again) == rows_of_spark(book)


def test_sign_ups_do_not_depend_on_arrival_order_or_restarts(spark, split_source):
    """The later half of the sign-ups arrives first, the rest after a restart: outcomes equal the batch job's
    and every customer row is complete."""
    t = Tables(spark, split_source)
    source, run = (tempfile.mkdtemp(prefix="stream-late-", dir="/tmp") for _ in range(2))
    for name in TABLES:
        if name != "registrations":
            os.symlink(os.path.join(split_source, f"{name}.parquet"), os.path.join(source, f"{name}.parquet"))
    # Made-up sign-ups: every form once more under a higher seq, so that the late half holds emails of the early one.
    top = t.registrations.agg(F.max("seq")).collect()[0][0]
    late = t.registrations.withColumn("seq", F.col("seq") + top)
    folder = os.path.join(source, "registrations.parquet")
    late.coalesce(1).write.parquet(folder)
    streams.stream_registration_intake(spark, source, run=run).count()
    t.registrations.coalesce(1).write.mode("append").parquet(folder)
    got = streams.stream_registration_intake(spark, source, run=run)
    want = intake.register_customers(t.registrations.unionByName(late), t.customers)
    _same(got, want, ["seq", "email_norm", "outcome"])
    customers = streams.signed_up_customers(spark, run)
    _same(customers, intake.registered_customers(want, streams.NOW), ["email", "full_name", "passport", "created_date"])


def _late_half_first(spark, source, name, run_stream):
    """Run a stream over the later half of table ``name``, then again over all of it; return the second result."""
    t = Tables(spark, source)
    late = tempfile.mkdtemp(prefix="stream-late-", dir="/tmp")
    for table in TABLES:
        if table != name:
            os.symlink(os.path.join(source, f"{table}.parquet"), os.path.join(late, f"{table}.parquet"))
    middle = t[name].agg(F.percentile("seq", F.lit(0.5)).cast("long")).collect()[0][0]
    folder = os.path.join(late, f"{name}.parquet")
    t[name].where(F.col("seq") > middle).coalesce(1).write.parquet(folder)
    run_stream(late).count()
    t[name].where(F.col("seq") <= middle).repartition(2, "seq").write.mode("append").parquet(folder)
    return run_stream(late)


def test_admission_does_not_depend_on_arrival_order_or_restarts(spark, split_source):
    t = Tables(spark, split_source)
    # Made-up shortage of seats, so that late requests take seats from earlier arrivals.
    few = tempfile.mkdtemp(prefix="stream-few-", dir="/tmp")
    for table in TABLES:
        if table not in ("schedules", "booking_requests"):
            os.symlink(os.path.join(split_source, f"{table}.parquet"), os.path.join(few, f"{table}.parquet"))
    t.schedules.withColumn("total_seats", F.col("total_seats") + 5).write.parquet(f"{few}/schedules.parquet")
    t.booking_requests.withColumn("schedule_id", F.col("schedule_id") % 9 + 1).write.parquet(f"{few}/booking_requests.parquet")
    t = Tables(spark, few)
    run = tempfile.mkdtemp(prefix="stream-run-", dir="/tmp")
    got = _late_half_first(spark, few, "booking_requests", lambda source: streams.stream_booking_admission(
        spark, source, run=run, max_files_per_trigger=1))
    want = intake.admit_bookings(t.booking_requests, t.bookings, t.schedules, t.customers)
    assert want.where("outcome = 'no_seats'").count() > 0
    _same(got, want, ["seq", "schedule_id", "party", "outcome"])
    made = streams.admitted_bookings(spark, run)
    assert made.where("status = 'Cancelled'").count() > 0
    keys = ["customer_id", "schedule_id", "num_adults"]
    _same(made.where("status = 'Pending'"), want.where("outcome = 'accepted'").join(
        t.booking_requests.select("seq", "num_adults"), "seq"), keys)


def test_guest_stream_recognises_guests_and_departures_in_any_order(spark, split_source):
    t = Tables(spark, split_source)
    run = tempfile.mkdtemp(prefix="stream-run-", dir="/tmp")
    got = _late_half_first(spark, split_source, "guest_requests", lambda source: streams.stream_guest_checkout(
        spark, source, run=run, max_files_per_trigger=1))
    forms = intake.checkout_forms(t.guest_requests, t.packages)
    accepted = forms.where("outcome = 'accepted'")
    _same(got, forms, ["seq", "outcome", "reason"])
    _same(got.where("outcome = 'accepted'"), accepted, ["seq", "num_adults", "num_children"])
    assert got.where("outcome = 'rejected' AND coalesce(num_adults, customer_id, schedule_id) IS NOT NULL").count() == 0

    people = intake.customer_changes(accepted, t.customers)
    trips = intake.ensure_schedules(accepted, t.schedules).withColumnRenamed("departure_date", "travel")
    want = accepted.join(people, "email_norm").join(trips, ["package_id", "travel"])
    both = got.join(want.select("seq", F.col("customer_id").alias("c"), F.col("schedule_id").alias("s"), "is_new", "created"),
                    "seq").collect()
    assert len(both) == accepted.count() > 0
    assert all((r.new_customer, r.new_schedule) == (r.is_new, r.created) for r in both)
    assert all(r.is_new or r.customer_id == r.c for r in both) and all(r.created or r.schedule_id == r.s for r in both)
    for ours, theirs in (("customer_id", "c"), ("schedule_id", "s")):  # one id of ours for each of the batch job's
        pairs = {(r[ours], r[theirs]) for r in both}
        assert len(pairs) == len({p[0] for p in pairs}) == len({p[1] for p in pairs})
    _same(streams.guest_changes(spark, run), people, ["email_norm", "name", "phone", "is_new"])
    for name in ("bookings", "payments", "booking_extras"):
        rows = spark.read.parquet(f"{run}/sink/{name}")
        assert rows.count() == rows.select("booking_id").distinct().count() == len(both)


def test_a_batch_is_kept_whole_before_several_stages_read_it(spark, tmp_path, monkeypatch):
    kept, assign_ids = [], streams.assign_ids

    def watched(*args, **names):
        kept.extend((r.numCachedPartitions(), r.numPartitions()) for r in spark.sparkContext._jsc.sc().getRDDStorageInfo())
        return assign_ids(*args, **names)

    monkeypatch.setattr(streams, "assign_ids", watched)
    spark.catalog.clearCache()
    batch = spark.range(10, numPartitions=3).selectExpr("id AS seq", "if(id % 2 = 0, 'registered', 'duplicate_email') AS outcome")
    streams._append_with_ids(spark, str(tmp_path), batch, 0, F.col("outcome") == "registered", 100, "customer_id", "customers", lambda x: x)
    assert (3, 3) in kept
    rows = spark.read.parquet(f"{tmp_path}/sink/outcomes").collect()
    assert {r.seq: r.customer_id for r in rows} == {i: None if i % 2 else 101 + i // 2 for i in range(10)}
