"""Booking intake: admission against free seats, guest checkout, sign-ups and generated keys.

Requests are handled as if one at a time in ``seq`` order.  Admission is an
ordered fold per schedule (a rejected party uses no seats, so it is not a
running sum); everything else here is joins, aggregations and ranks.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourspark.functions.columns import (is_blank, is_cancelled, norm_email, party_size, rounded_total,
                                         strip_ws)
from tourspark.operators.fold import CHUNK_WIDTH, stock_fold
from tourspark.operators.ranking import seq_rank

# Seats of a schedule created for a guest's travel date.
NEW_SCHEDULE_SEATS = 40
NEW_CUSTOMER_NATIONALITY = "Thai"


def admit_bookings(requests: DataFrame, bookings: DataFrame, schedules: DataFrame, customers: DataFrame,
                   width: int = CHUNK_WIDTH) -> DataFrame:
    """Admission outcome per request: seq, schedule_id, customer_id, party, free_before, outcome.

    free seats = total_seats - seats of non-cancelled bookings - parties accepted
    earlier; checks run in the order unknown_schedule, no_seats, unknown_customer.
    """
    req = requests.select("seq", "customer_id", "schedule_id", party_size().cast("int").alias("party"))
    booked = (bookings.where(~is_cancelled("status")).groupBy("schedule_id")
              .agg(F.sum(F.col("num_adults") + F.col("num_children")).cast("long").alias("_booked")))
    sched = (schedules.select("schedule_id", "total_seats")
             .join(req.select("schedule_id").distinct(), "schedule_id", "left_semi")
             .join(booked, "schedule_id", "left")
             .withColumn("state0", (F.col("total_seats") - F.coalesce(F.col("_booked"), F.lit(0))).cast("long")))
    known_customers = customers.select("customer_id", F.lit(True).alias("known_customer")).dropDuplicates(["customer_id"])
    events = (req.join(sched.select("schedule_id"), "schedule_id", "left_semi")
              .join(known_customers, "customer_id", "left")
              .select("schedule_id", "seq", "customer_id", "party",
                      F.coalesce(F.col("known_customer"), F.lit(False)).alias("known_customer")))
    # Unknown customers take no seats, whatever is free.
    asked = events.withColumn("_seats", F.when(F.col("known_customer"), F.col("party").cast("long")))
    outcome = (F.when(F.col("party").isNull() | (F.col("party") > F.col("state_before")), F.lit("no_seats"))
               .when(~F.col("known_customer"), F.lit("unknown_customer")).otherwise(F.lit("accepted")))
    known = stock_fold(asked, sched.select("schedule_id", "state0"), "schedule_id", "seq", "_seats", width).select(
        "seq", "schedule_id", "customer_id", "party", F.col("state_before").alias("free_before"), outcome.alias("outcome"))
    unknown = (req.join(sched.select("schedule_id"), "schedule_id", "left_anti")
               .select("seq", "schedule_id", "customer_id", "party", F.lit(None).cast("long").alias("free_before"),
                       F.lit("unknown_schedule").alias("outcome")))
    return known.unionByName(unknown)


def new_bookings_from(admitted: DataFrame, requests: DataFrame, last_booking_id: Column, now: datetime) -> DataFrame:
    """Pending bookings for accepted requests; ids follow ``last_booking_id`` in seq order, with no gaps."""
    acc = (admitted.where(F.col("outcome") == "accepted").select("seq")
           .join(requests.select("seq", "customer_id", "schedule_id", "num_adults", "num_children"), "seq"))
    ranked = seq_rank(acc)
    return ranked.select("seq", (last_booking_id + F.col("rank")).alias("booking_id"), "customer_id", "schedule_id",
                         "num_adults", F.coalesce(F.col("num_children"), F.lit(0)).alias("num_children"),
                         F.lit(now).cast("timestamp_ntz").alias("booking_date"), F.lit("Pending").alias("status"))


def insert_bookings(requests: DataFrame, bookings: DataFrame, now: datetime) -> DataFrame:
    """Admin insert of every request as a booking: generated ids and defaults, no seat or party checks."""
    from tourspark.operators.maintenance import insert_rows
    return insert_rows(bookings, "bookings",
                       requests.select("seq", "customer_id", "schedule_id", "num_adults", "num_children"), now)


def dangling_references(rows: DataFrame, customers: DataFrame, schedules: DataFrame) -> DataFrame:
    """Inserted rows whose customer or schedule does not exist (the foreign keys they break)."""
    miss_c = rows.join(customers.select("customer_id"), "customer_id", "left_anti").select(
        "seq", "booking_id", F.lit("customer_id").alias("column"))
    miss_s = rows.join(schedules.select("schedule_id"), "schedule_id", "left_anti").select(
        "seq", "booking_id", F.lit("schedule_id").alias("column"))
    return miss_c.unionByName(miss_s)


def open_payments(bookings: DataFrame, payments: DataFrame, schedules: DataFrame, packages: DataFrame,
                  now: datetime) -> DataFrame:
    """One Pending payment at the current price for each booking without one; ids increase with booking_id."""
    last = payments.select(F.coalesce(F.max("payment_id"), F.lit(0))).scalar()
    unpaid = (bookings.join(payments.select("booking_id"), "booking_id", "left_anti")
              .join(schedules.select("schedule_id", "package_id"), "schedule_id", "left")
              .join(packages.select("package_id", "price_per_person"), "package_id", "left")
              .select("booking_id", rounded_total().alias("amount")))
    ranked = seq_rank(unpaid, seq="booking_id")
    return ranked.select((last + F.col("rank")).alias("payment_id"), "booking_id", "amount",
                         F.lit(now).cast("timestamp_ntz").alias("payment_date"),
                         F.lit(None).cast("string").alias("payment_method"), F.lit("Pending").alias("status"))


def parse_travel_date(c="travel_date") -> Column:
    """A real date written year-month-day with 1- or 2-digit month and day, else NULL."""
    text = strip_ws(c)
    shaped = text.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$")
    return F.when(shaped, F.try_to_date(text, "yyyy-M-d"))


def parse_count(c: str, default: int) -> Column:
    """Digits (with surrounding spaces, optionally signed) as an int, else ``default``."""
    text = strip_ws(c)
    return F.coalesce(F.when(text.rlike(r"^[+-]?\d+$"), text.try_cast("int")), F.lit(default))


def checkout_forms(guest_requests: DataFrame, packages: DataFrame) -> DataFrame:
    """Guest forms validated: outcome, reason, normalised email, travel date, party."""
    forms = guest_requests.join(packages.select("package_id", "duration_days", F.lit(True).alias("_pkg")),
                                "package_id", "left")
    travel = parse_travel_date()
    reason = (F.when(F.col("_pkg").isNull(), F.lit("unknown_package"))
              .when(is_blank("full_name"), F.lit("missing_name"))
              .when(is_blank("email"), F.lit("missing_email"))
              .when(travel.isNull(), F.lit("bad_date")))
    return forms.select(
        "seq", "ts", "package_id", "duration_days", F.when(reason.isNull(), F.lit("accepted"))
        .otherwise(F.lit("rejected")).alias("outcome"), reason.alias("reason"),
        norm_email("email").alias("email_norm"), strip_ws("full_name").alias("name"),
        strip_ws("phone").alias("phone_norm"), travel.alias("travel"),
        parse_count("num_adults", 1).alias("num_adults"), parse_count("num_children", 0).alias("num_children"),
        "time_slot", "accommodation", "guide_name")


def return_date(departure: str) -> Column:
    """The last day of a trip that leaves on ``departure`` and takes duration_days (one, if unknown)."""
    return F.date_add(departure, F.greatest(F.lit(0), F.coalesce(F.col("duration_days"), F.lit(1)) - 1))


def ensure_schedules(forms: DataFrame, schedules: DataFrame, by_first_form: bool = False) -> DataFrame:
    """Per distinct (package, date) of valid forms: the lowest existing schedule id, else a new schedule.

    New schedules are numbered by package and date, or in order of the first form that needs them.
    """
    wanted = (forms.where(F.col("travel").isNotNull())
              .groupBy("package_id", F.col("travel").alias("departure_date"))
              .agg(F.any_value("duration_days").alias("duration_days"), F.min("seq").alias("_first")))
    existing = (schedules.groupBy("package_id", "departure_date")
                .agg(F.min("schedule_id").alias("schedule_id"), F.min_by("return_date", "schedule_id").alias("ret"),
                     F.min_by("total_seats", "schedule_id").alias("seats")))
    found = wanted.join(existing, ["package_id", "departure_date"], "left")
    last = schedules.select(F.coalesce(F.max("schedule_id"), F.lit(0))).scalar()
    new = found.where(F.col("schedule_id").isNull())
    new_ranked = seq_rank(new, seq="_first") if by_first_form else _rank_by_pair(new)
    created = new_ranked.select(
        "package_id", "departure_date", (last + F.col("rank")).alias("schedule_id"), F.lit(True).alias("created"),
        return_date("departure_date").alias("return_date"), F.lit(NEW_SCHEDULE_SEATS).alias("total_seats"))
    kept = found.where(F.col("schedule_id").isNotNull()).select(
        "package_id", "departure_date", "schedule_id", F.lit(False).alias("created"), F.col("ret").alias("return_date"),
        F.col("seats").alias("total_seats"))
    return kept.unionByName(created)


def _rank_by_pair(df: DataFrame) -> DataFrame:
    """Rank rows by (package_id, departure_date), bucketed on package_id ranges."""
    from tourspark.operators.ranking import DEFAULT_WIDTH, global_position
    return global_position(df, [F.col("package_id").asc(), F.col("departure_date").asc()],
                           F.floor(F.col("package_id") / F.lit(DEFAULT_WIDTH)), name="rank")


def customer_changes(forms: DataFrame, customers: DataFrame) -> DataFrame:
    """What guest forms say about each email: customer_id, is_new, the latest name and the latest non-blank phone.

    An email that customers hold goes to the lowest such id; new emails get ids after the
    current maximum in order of their first form.
    """
    phone_given = F.col("phone_norm") != ""
    per_email = (forms.where(F.col("email_norm") != "").groupBy("email_norm")
                 .agg(F.max_by("name", "seq").alias("name"),
                      F.max_by(F.when(phone_given, F.col("phone_norm")), F.when(phone_given, F.col("seq"))).alias("phone"),
                      F.min("seq").alias("_first")))
    owners = customers.groupBy(norm_email("email").alias("email_norm")).agg(F.min("customer_id").alias("customer_id"))
    matched = per_email.join(owners, "email_norm", "left")
    last = customers.select(F.coalesce(F.max("customer_id"), F.lit(0))).scalar()
    fresh = seq_rank(matched.where(F.col("customer_id").isNull()), seq="_first")
    columns = ["email_norm", "name", "phone"]
    return (matched.where(F.col("customer_id").isNotNull()).select(*columns, "customer_id", F.lit(False).alias("is_new"))
            .unionByName(fresh.select(*columns, (last + F.col("rank")).alias("customer_id"), F.lit(True).alias("is_new"))))


def changed_customers(customers: DataFrame, changes: DataFrame, now: datetime, how: str = "inner") -> DataFrame:
    """The customers that ``changes`` update or create (columns of ``customers`` plus ``is_new``); new ones are created
    at ``now``.  A left join keeps all others too."""
    updates = changes.where(~F.col("is_new")).select("customer_id", F.col("name").alias("_name"), F.col("phone").alias("_phone"))
    updated = (customers.join(updates, "customer_id", how)
               .withColumn("full_name", F.coalesce(F.col("_name"), F.col("full_name")))
               .withColumn("phone", F.coalesce(F.col("_phone"), F.col("phone")))
               .select(*customers.columns, F.lit(False).alias("is_new")))
    known = {"customer_id": F.col("customer_id"), "full_name": F.col("name"), "email": F.col("email_norm"),
             "phone": F.col("phone"), "nationality": F.lit(NEW_CUSTOMER_NATIONALITY), "created_date": F.lit(now)}
    new_rows = changes.where("is_new").select(
        *[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in customers.schema.fields],
        F.lit(True).alias("is_new"))
    return updated.unionByName(new_rows)


def upsert_customers(forms: DataFrame, customers: DataFrame, now: datetime) -> DataFrame:
    """Customers after applying forms by email: name from the latest form, phone from the latest non-blank one."""
    return changed_customers(customers, customer_changes(forms, customers), now, "left")


def normalize_registrations(registrations: DataFrame) -> DataFrame:
    """Sign-up forms normalised: email, full name and a prefixed document number."""
    passport = strip_ws("passport")
    document = (F.when(F.coalesce(passport, F.lit("")) == "", F.lit(""))
                .when(F.lower(strip_ws("doc_type")) == "thid", F.concat(F.lit("ID:"), F.col("passport")))
                .otherwise(F.concat(F.lit("PP:"), F.col("passport"))))
    return registrations.select(
        "seq", "ts", norm_email("email").alias("email_norm"),
        F.concat(strip_ws("first_name"), F.lit(" "), strip_ws("last_name")).alias("full_name"),
        document.alias("document"), "phone", "dob", "nationality", "address")


def register_customers(registrations: DataFrame, customers: DataFrame) -> DataFrame:
    """Outcome per sign-up: duplicate_email when a customer or an earlier sign-up holds the email, else registered."""
    regs = normalize_registrations(registrations)
    first = regs.groupBy("email_norm").agg(F.min("seq").alias("_first"))
    held = customers.select(norm_email("email").alias("email_norm")).distinct().withColumn("_held", F.lit(True))
    judged = (regs.join(first, "email_norm", "left").join(held, "email_norm", "left")
              .withColumn("outcome", F.when(F.col("_held").isNotNull() | (F.col("seq") > F.col("_first")),
                                            F.lit("duplicate_email")).otherwise(F.lit("registered"))))
    last = customers.select(F.coalesce(F.max("customer_id"), F.lit(0))).scalar()
    ids = seq_rank(judged.where(F.col("outcome") == "registered").select("seq")).select(
        "seq", (last + F.col("rank")).alias("customer_id"))
    return judged.join(ids, "seq", "left").select("seq", "email_norm", "full_name", "document", "outcome",
                                                  "customer_id", "phone", "dob", "nationality", "address")


def registered_customers(outcomes: DataFrame, now: datetime) -> DataFrame:
    """New customer rows for registered sign-ups."""
    return (outcomes.where(F.col("outcome") == "registered")
            .select("customer_id", "full_name", F.col("email_norm").alias("email"), "phone",
                    F.col("document").alias("passport"), F.try_to_date(strip_ws("dob"), "yyyy-M-d").alias("date_of_birth"),
                    "nationality", "address", F.lit(now).cast("timestamp_ntz").alias("created_date")))


def assign_ids(rows: DataFrame, last_id: Column, seq: str = "seq", name: str = "new_id") -> DataFrame:
    """Consecutive keys after ``last_id`` in ``seq`` order, independent of partitioning."""
    return seq_rank(rows, seq=seq).withColumn(name, last_id + F.col("rank")).drop("rank")


# Reference SQL (DuckDB).
ASSIGN_IDS_SQL = """
SELECT seq, (SELECT coalesce(max(customer_id), 0) FROM customers) + row_number() OVER (ORDER BY seq) AS new_id
FROM registrations
"""


OPEN_PAYMENTS_SQL = """
SELECT (SELECT coalesce(max(payment_id), 0) FROM payments) + row_number() OVER (ORDER BY b.booking_id) AS payment_id,
       b.booking_id, CAST(b.num_adults * p.price_per_person + b.num_children * p.price_per_person * 0.5 AS DECIMAL(12,2)) AS amount,
       TIMESTAMP '2026-05-01 00:00:00' AS payment_date, CAST(NULL AS VARCHAR) AS payment_method, 'Pending' AS status
FROM bookings b LEFT JOIN schedules s ON b.schedule_id = s.schedule_id LEFT JOIN packages p ON s.package_id = p.package_id
WHERE b.booking_id NOT IN (SELECT booking_id FROM payments)
"""

CUSTOMER_REGISTRATION_INTAKE_SQL = """
WITH r AS (
  SELECT seq, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_norm,
         regexp_replace(first_name, '^\\s+|\\s+$', '', 'g') || ' ' || regexp_replace(last_name, '^\\s+|\\s+$', '', 'g') AS full_name,
         CASE WHEN coalesce(regexp_replace(passport, '^\\s+|\\s+$', '', 'g'), '') = '' THEN ''
              WHEN lower(regexp_replace(doc_type, '^\\s+|\\s+$', '', 'g')) = 'thid' THEN 'ID:' || passport
              ELSE 'PP:' || passport END AS document
  FROM registrations),
j AS (
  SELECT r.*, CASE WHEN r.email_norm IN (SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) FROM customers)
                     OR seq > min(seq) OVER (PARTITION BY email_norm) THEN 'duplicate_email' ELSE 'registered' END AS outcome
  FROM r)
SELECT seq, email_norm, full_name, document, outcome,
       CASE WHEN outcome = 'registered' THEN (SELECT coalesce(max(customer_id), 0) FROM customers)
            + row_number() OVER (PARTITION BY outcome = 'registered' ORDER BY seq) END AS customer_id
FROM j
"""

ADMIT_BOOKINGS_SQL = """
WITH RECURSIVE req AS (
  SELECT seq, customer_id, schedule_id, CAST(num_adults + coalesce(num_children, 0) AS INTEGER) AS party FROM booking_requests),
x0 AS (
  SELECT s.schedule_id, CAST(s.total_seats - coalesce(b.seats, 0) AS BIGINT) AS free FROM schedules s
  LEFT JOIN (SELECT schedule_id, sum(num_adults + num_children) AS seats FROM bookings
             WHERE lower(rtrim(status)) <> 'cancelled' GROUP BY schedule_id) b ON b.schedule_id = s.schedule_id),
k AS (
  SELECT req.*, row_number() OVER (PARTITION BY req.schedule_id ORDER BY seq) AS n,
         coalesce(req.customer_id IN (SELECT customer_id FROM customers), false) AS known
  FROM req WHERE schedule_id IN (SELECT schedule_id FROM schedules)),
r(schedule_id, n, seq, party, free_before, outcome, free) AS (
  SELECT schedule_id, 0, CAST(NULL AS BIGINT), CAST(NULL AS INTEGER), CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), free
  FROM x0 WHERE schedule_id IN (SELECT schedule_id FROM k)
  UNION ALL
  SELECT schedule_id, n, seq, party, free, outcome, CASE WHEN outcome = 'accepted' THEN free - party ELSE free END
  FROM (SELECT k.schedule_id, k.n, k.seq, k.party, r.free,
               CASE WHEN k.party IS NULL OR k.party > r.free THEN 'no_seats' WHEN NOT k.known THEN 'unknown_customer'
                    ELSE 'accepted' END AS outcome
        FROM r JOIN k ON k.schedule_id = r.schedule_id AND k.n = r.n + 1) step)
SELECT seq, schedule_id, party, free_before, outcome FROM r WHERE n > 0
UNION ALL
SELECT seq, schedule_id, party, CAST(NULL AS BIGINT), 'unknown_schedule' FROM req
WHERE schedule_id NOT IN (SELECT schedule_id FROM schedules)
"""
