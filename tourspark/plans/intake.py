"""Intake jobs: member bookings, guest checkout, sign-ups, admin inserts and generated keys.

Jobs that change tables write the new and changed rows of each, and the per-request
outcomes, to one new snapshot folder over the source, which is never modified.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourspark.functions.columns import canonical_status
from tourspark.operators import intake as ik
from tourspark.operators import lifecycle as lc
from tourspark.operators.audit import audit_rows
from tourspark.operators.fold import CHUNK_WIDTH
from tourspark.plans import NOW
from tourspark.session import run_dir, small_tasks
from tourspark.sources.layers import Changes
from tourspark.sources.schemas import BOOKING_EXTRAS_SCHEMA, SPECS
from tourspark.sources.tables import ResumableSnapshot, Tables, read_snapshot


def _max_id(df: DataFrame, col: str):
    return df.select(F.coalesce(F.max(col), F.lit(0))).scalar()


def _first_id(df: DataFrame, col: str):
    return df.select(F.coalesce(F.min(col), F.lit(2 ** 63 - 1))).scalar()


def admit_bookings(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return ik.admit_bookings(t.booking_requests, t.bookings, t.schedules, t.customers).select(
        "seq", "schedule_id", "party", "free_before", "outcome")


def _snapshot(spark: SparkSession, job: str, target: str | None, folder: str | None, base: str,
              on_written=None) -> ResumableSnapshot:
    """The snapshot over ``base`` that a job writes: ``folder`` to go on in one, else a new one under ``target``."""
    return ResumableSnapshot(spark, folder or f"{target or run_dir(spark, job)}/snapshot-{uuid.uuid4().hex}", on_written, base)


def _member_requests(t: Tables, snap: ResumableSnapshot, now: datetime, width: int) -> dict[str, DataFrame | Changes]:
    """Admit the member requests of ``t``: what changes in its tables and the outcome of each request.

    The decisions are written before anything reads them twice, so the fold runs once and neither a
    lost executor nor a restart decides again; numbering and every output start from that copy.
    """
    snap.write(_decisions=ik.admit_bookings(t.booking_requests, t.bookings, t.schedules, t.customers, width=width))
    done = snap.read("_decisions")
    snap.write(_accepted=ik.new_bookings_from(done, t.booking_requests, _max_id(t.bookings, "booking_id"), now))
    new = snap.read("_accepted")
    audit = audit_rows(new, _max_id(t.audit_logs, "log_id"), F.lit("Bookings"), F.lit("INSERT"),
                       F.concat(F.lit("BookingID="), F.col("booking_id").cast("string")), F.col("customer_id"),
                       F.lit("customer"), F.lit(now).cast("timestamp_ntz"))
    return {"bookings": Changes(new.drop("seq"), only_new=True),
            "audit_logs": Changes(audit.drop("seq"), only_new=True),
            "intake_outcomes": done.select("seq", "outcome").join(new.select("seq", "booking_id"), "seq", "left")}


def member_booking_intake(spark: SparkSession, source: str, now: datetime = NOW, target: str | None = None,
                          resume_from: str | None = None, width: int = CHUNK_WIDTH,
                          folder: str | None = None) -> DataFrame:
    """Admit member requests in seq order; add Pending bookings and INSERT audit rows; report outcomes.

    ``resume_from`` names the snapshot of an earlier run: its bookings (with the accepted ones)
    are the starting state and its handled seqs are not admitted again.  ``folder`` names the
    snapshot to write; given that of a run that was stopped, the job finishes it.
    """
    t = Tables(spark, source)
    handled = None
    if resume_from:
        handled = read_snapshot(spark, resume_from, "intake_outcomes")
        t = t.replace(bookings=read_snapshot(spark, resume_from, "bookings"),
                      audit_logs=read_snapshot(spark, resume_from, "audit_logs"),
                      booking_requests=t.booking_requests.join(handled.select("seq"), "seq", "left_anti"))
    snap = _snapshot(spark, "member_booking_intake", target, folder, resume_from or source)
    changed = _member_requests(t, snap, now, width)
    if handled is not None:
        changed["intake_outcomes"] = handled.unionByName(changed["intake_outcomes"])
    snap.write(**changed)
    return snap.read("intake_outcomes")


def insert_rows(spark: SparkSession, source: str, rows: DataFrame, now: datetime = NOW,
                target: str | None = None) -> DataFrame:
    """Admin insert of booking rows (seq, customer_id, schedule_id, num_adults, num_children), with no
    seat or party check; writes the bookings, INSERT audit rows and a report of broken references."""
    t = Tables(spark, source)
    snap = _snapshot(spark, "insert_rows", target, None, source)
    snap.write(inserted=ik.insert_bookings(rows, t.bookings, now))
    rows = snap.read("inserted")
    audit = audit_rows(rows, _max_id(t.audit_logs, "log_id"), F.lit("Bookings"), F.lit("INSERT"),
                       F.concat(F.lit("BookingID="), F.col("booking_id").cast("string")), F.lit(None),
                       F.lit("employee"), F.lit(now).cast("timestamp_ntz"))
    snap.write(bookings=Changes(rows.drop("seq"), only_new=True), audit_logs=Changes(audit.drop("seq"), only_new=True),
               dangling_references=ik.dangling_references(rows, t.customers, t.schedules))
    return rows


def open_payments(spark: SparkSession, source: str, now: datetime = NOW) -> DataFrame:
    t = Tables(spark, source)
    return ik.open_payments(t.bookings, t.payments, t.schedules, t.packages, now)


def ensure_schedules(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    forms = ik.checkout_forms(t.guest_requests, t.packages)
    # Every form naming a known package and a real date counts, whatever else it lacks.
    usable = forms.where((F.col("reason").isNull() | (F.col("reason") != "unknown_package"))
                         & F.col("travel").isNotNull())
    return ik.ensure_schedules(usable, t.schedules)


def upsert_customers(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    forms = ik.checkout_forms(t.guest_requests, t.packages)
    return ik.upsert_customers(forms, t.customers, NOW).select("customer_id", "full_name", "email", "phone", "nationality")


def _guest_forms(t: Tables, snap: ResumableSnapshot, now: datetime) -> dict[str, DataFrame | Changes]:
    """Turn the guest forms of ``t`` into bookings: what changes in its tables and the outcome of each form.

    Ids are settled in two small written steps (customers and schedules, then bookings), so
    a restart and every table derived from them see the same ones.
    """
    forms = ik.checkout_forms(t.guest_requests, t.packages)
    accepted = forms.where(F.col("outcome") == "accepted")
    snap.write(_guest_customers=ik.customer_changes(accepted, t.customers),
               _guest_schedules=ik.ensure_schedules(accepted, t.schedules, by_first_form=True))
    guests, trips = snap.read("_guest_customers"), snap.read("_guest_schedules")
    resolved = (accepted.join(guests.select("email_norm", "customer_id"), "email_norm")
                .join(trips.select("package_id", F.col("departure_date").alias("travel"), "schedule_id"),
                      ["package_id", "travel"]))
    snap.write(_guest_bookings=ik.assign_ids(resolved, _max_id(t.bookings, "booking_id"), name="booking_id"))
    done = snap.read("_guest_bookings")
    opened = trips.where("created").select("schedule_id", "package_id", "departure_date", "return_date", "total_seats",
                                           F.lit(None).cast("long").alias("guide_id"))
    new_bookings = done.select("booking_id", "customer_id", "schedule_id", "num_adults", "num_children",
                               F.lit(now).cast("timestamp_ntz").alias("booking_date"), F.lit("Pending").alias("status"))
    payments = ik.open_payments(new_bookings, t.payments.limit(0), t.schedules.unionByName(opened), t.packages, now)
    payments = payments.withColumn("payment_id", F.col("payment_id") + F.lit(_max_id(t.payments, "payment_id")))
    outcomes = (forms.join(done.select("seq", "booking_id", "customer_id", "schedule_id"), "seq", "left")
                .select("seq", "outcome", "reason", "booking_id", "customer_id", "schedule_id", "num_adults",
                        "num_children"))
    return {"customers": Changes(ik.changed_customers(t.customers, guests, now).drop("is_new")),
            "schedules": Changes(opened, only_new=True),
            "bookings": Changes(new_bookings, only_new=True),
            "payments": Changes(payments, only_new=True),
            "booking_extras": done.select(*[f.name for f in BOOKING_EXTRAS_SCHEMA.fields]),
            "checkout_outcomes": outcomes}


def guest_checkout_bookings(spark: SparkSession, source: str, now: datetime = NOW, target: str | None = None,
                            folder: str | None = None, on_written: Callable[[str], None] | None = None) -> DataFrame:
    """Guest forms to customers, schedules, Pending bookings, open payments and extras; the ids each form got.

    ``folder`` names the snapshot to write.  Given that of a run that was stopped at any point, the job
    finishes it: nothing is created twice, and the tables equal those of a run that never stopped.
    """
    snap = _snapshot(spark, "guest_checkout_intake", target, folder, source, on_written)
    snap.write(**_guest_forms(Tables(spark, source), snap, now))
    return snap.read("checkout_outcomes").select("seq", "outcome", "reason", "booking_id", "customer_id", "schedule_id")


def guest_checkout_intake(spark: SparkSession, source: str, now: datetime = NOW, target: str | None = None,
                          folder: str | None = None) -> DataFrame:
    """Guest checkout as in :func:`guest_checkout_bookings`; one outcome per form with the party it was read as."""
    snap = _snapshot(spark, "guest_checkout_intake", target, folder, source)
    guest_checkout_bookings(spark, source, now, folder=snap.folder)
    return snap.read("checkout_outcomes").drop("booking_id")


def daily_booking_run(spark: SparkSession, source: str, now: datetime = NOW, target: str | None = None,
                      folder: str | None = None, width: int = CHUNK_WIDTH) -> DataFrame:
    """One booking day: sign-ups, guest checkouts, member requests, then lifecycle commands.

    Each stage sees the tables as the one before left them, so a request or command may name a customer,
    schedule or booking made earlier in the run.  Between the stages only decisions and changed rows are
    written; what the day changes in each table is put together at the end, with a report of every
    form, request and command.  ``folder`` names the snapshot to write; given that of a run that
    was stopped, the job finishes it.  Returns the final bookings and where each came from.
    """
    before = Tables(spark, source)
    snap = _snapshot(spark, "daily_booking_run", target, folder, source)
    with small_tasks(spark):
        snap.write(registration_outcomes=ik.register_customers(before.registrations, before.customers))
        signed_up = snap.read("registration_outcomes")
        spelled = before.bookings.withColumn("_plain", canonical_status("status")).where(F.col("_plain") != F.col("status"))
        day = {"bookings": Changes(spelled.withColumn("status", F.col("_plain")).drop("_plain"))}
        t = before

        def change(stage: str, found: dict[str, Changes], reread: tuple[str, ...] = ()) -> None:
            """Apply what a stage changes.  Changes of the tables in ``reread`` take joins or ranks to find, and
            several later steps read them, so these are written first."""
            nonlocal t
            stored = {name: f"_{name}_after_{stage}" for name in reread}
            snap.write(**{stored[name]: found[name].rows for name in reread})
            found = found | {name: replace(found[name], rows=snap.read(stored[name])) for name in reread}
            t = t.replace(**found)
            for name, more in found.items():
                day[name] = day[name].then(more, SPECS[name].key) if name in day else more

        change("sign_ups", {"customers": Changes(ik.registered_customers(signed_up, now), only_new=True)})
        reports = {}
        for stage, run, reread in (("guests", lambda: _guest_forms(t, snap, now), ("customers", "payments")),
                                   ("members", lambda: _member_requests(t, snap, now, width), ("audit_logs",))):
            found = run()
            reports |= {name: df for name, df in found.items() if not isinstance(df, Changes)}
            change(stage, {name: df for name, df in found.items() if isinstance(df, Changes)}, reread)

        snap.write(command_outcomes=lc.replay(t.commands, t.bookings))
        done = snap.read("command_outcomes")
        change("commands", {
            "bookings": Changes(lc.commanded_bookings(t.bookings, done)),
            "payments": Changes(lc.touched_payments(t.payments, done)),
            "audit_logs": Changes(lc.lifecycle_audit(done, t.commands, t.audit_logs).drop("seq"), only_new=True)},
            ("bookings", "payments"))
        snap.write(**reports, **day)
    origin = (F.when(F.col("booking_id") <= _max_id(before.bookings, "booking_id"), F.lit("existing"))
              .when(F.col("booking_id") < _first_id(snap.read("_accepted"), "booking_id"), F.lit("guest"))
              .otherwise(F.lit("member")))
    return snap.read("bookings").select("booking_id", origin.alias("source"), "customer_id", "schedule_id", "num_adults",
                                        "num_children", "booking_date", "status")


def customer_registration_intake(spark: SparkSession, source: str, now: datetime = NOW,
                                 target: str | None = None) -> DataFrame:
    """Register new customers from sign-up forms, rejecting emails already held; write the new customers."""
    t = Tables(spark, source)
    snap = _snapshot(spark, "customer_registration_intake", target, None, source)
    snap.write(registration_outcomes=ik.register_customers(t.registrations, t.customers))
    outcomes = snap.read("registration_outcomes")
    snap.write(customers=Changes(ik.registered_customers(outcomes, now), only_new=True))
    return outcomes.select("seq", "email_norm", "full_name", "document", "outcome", "customer_id")


def assign_ids(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return ik.assign_ids(t.registrations.select("seq"), _max_id(t.customers, "customer_id")).select("seq", "new_id")


def guest_e_tickets(spark: SparkSession, source: str, now: datetime = NOW, target: str | None = None) -> DataFrame:
    """E-tickets of the bookings guest checkout creates, using the time slot, accommodation and guide
    the guests typed (stored as booking extras) over the schedule's guide and the duration rule."""
    from tourspark.operators.tickets import e_tickets
    snap = _snapshot(spark, "guest_e_tickets", target, None, source)
    guest_checkout_bookings(spark, source, now, folder=snap.folder)
    t = Tables(spark, source)
    extras = snap.read("booking_extras")
    new = snap.read("bookings").join(extras.select("booking_id"), "booking_id", "left_semi")
    return e_tickets(new, snap.read("customers"), snap.read("schedules"),
                     t.packages, t.guides, extras).select(
        "booking_id", "customer_name", "phone", "duration_days", "is_confirmed", "total", "guide", "accommodation",
        "time_slot")
