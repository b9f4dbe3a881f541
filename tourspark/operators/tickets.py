"""Prices, tickets, invoices and messages derived from bookings.

Prices are always the package's *current* price; no price is stored on a
booking.  Adults pay the full price and children half; totals are exact
decimals, rounded half up to satang where a ticket or invoice prints them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourspark.functions.columns import (adult_total, child_total, english_name, lower_no_ws, norm_command,
                                         norm_email, party_total, rounded_total, status_in, strip_ws, ticket_code,
                                         ticket_number)
from tourspark.operators.ranking import position_within
from tourspark.operators.reports import schedule_dim

# Printed departure time per booked time slot; any other value is the morning slot.
TIME_SLOTS = {"morning": "09:00 AM", "afternoon": "01:00 PM", "sunset": "04:00 PM"}
DEFAULT_TIME_SLOT = "09:00 AM"
# Payment stamp per booking status.
STAMPS = [("Cancelled", "VOID"), ("Pending", "UNPAID"), ("PayLater", "UNPAID"), ("PendingReview", "UNVERIFIED"),
          ("Approved", "PAID"), ("Confirmed", "PAID")]
CONFIRMED_STATUSES = ("Approved", "Confirmed")


def priced(bookings: DataFrame, schedules: DataFrame, packages: DataFrame, guides: DataFrame | None = None) -> DataFrame:
    """Bookings with their schedule, package (and guide) columns: the base of every ticket table."""
    return bookings.join(schedule_dim(schedules, packages, guides), "schedule_id", "left")


def price_bookings(bookings: DataFrame, schedules: DataFrame, packages: DataFrame) -> DataFrame:
    """Every booking priced at the current package price: adult, child and rounded grand totals."""
    return priced(bookings, schedules, packages).select(
        "booking_id", F.col("price_per_person").alias("price"), adult_total().alias("adult_total"),
        child_total().alias("child_total"), rounded_total().alias("total"))


def guide_or(default: str, override: Column | None = None) -> Column:
    """A non-empty override, else the assigned guide's non-empty name, else ``default``."""
    assigned = F.when(F.coalesce(strip_ws("guide_full_name"), F.lit("")) != "", F.col("guide_full_name"))
    if override is None:
        return F.coalesce(assigned, F.lit(default))
    given = F.when(F.coalesce(strip_ws(override), F.lit("")) != "", override)
    return F.coalesce(given, assigned, F.lit(default))


def accommodation(override: Column | None = None) -> Column:
    rule = F.when(F.col("duration_days") > 1, F.lit("Included")).otherwise(F.lit("Day Trip"))
    if override is None:
        return rule
    return F.coalesce(F.when(F.coalesce(strip_ws(override), F.lit("")) != "", override), rule)


def time_slot(slot: Column | None = None) -> Column:
    if slot is None:
        return F.lit(DEFAULT_TIME_SLOT)
    table = F.create_map(*[F.lit(x) for kv in TIME_SLOTS.items() for x in kv])
    return F.coalesce(F.try_element_at(table, F.lower(strip_ws(slot))), F.lit(DEFAULT_TIME_SLOT))


def stamp(c="status") -> Column:
    expr = None
    for status, label in STAMPS:
        cond = status_in(c, status)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def customer_tickets(bookings: DataFrame, customers: DataFrame, schedules: DataFrame, packages: DataFrame,
                     guides: DataFrame, customer_ids: DataFrame | None = None) -> DataFrame:
    """Each customer's tickets (or only those of ``customer_ids``), newest booking first (position 1),
    with rounded total and unit price.

    The agency account holds a large share of bookings, so positions are numbered
    per (customer, id bucket) rather than in one window per customer.
    """
    who = customers.select("customer_id")
    if customer_ids is not None:
        who = who.join(customer_ids.select("customer_id"), "customer_id", "left_semi")
    # Numbered before they are joined, so that the joins to schedules and packages run once.
    numbered = position_within(bookings.join(who, "customer_id", "left_semi"), ["customer_id"], "booking_id", descending=True)
    return priced(numbered, schedules, packages, guides).select(
        "customer_id", "booking_id", "position", english_name().alias("tour_name"), "departure_date", "status",
        F.col("price_per_person").alias("unit_price"), rounded_total().alias("total"),
        F.coalesce(F.col("guide_full_name"), F.lit("-")).alias("guide_name"))


def submit_requests(commands: DataFrame) -> DataFrame:
    """Distinct (booking, actor) pairs of submit-payment commands."""
    return (commands.where(norm_command("command") == "submit_payment")
            .select("booking_id", "actor_id").distinct())


def booking_invoices(commands: DataFrame, bookings: DataFrame, customers: DataFrame, schedules: DataFrame,
                     packages: DataFrame) -> DataFrame:
    """Invoices for submit-payment requests: the owner's, or anyone's while the booking is Pending."""
    req = submit_requests(commands)
    joined = (req.join(bookings, "booking_id")
              .where((F.col("actor_id") == F.col("customer_id")) | status_in("status", "Pending")))
    return (priced(joined, schedules, packages)
            .join(customers.select("customer_id", "email"), "customer_id", "left")
            .select("booking_id", "actor_id", "customer_id", norm_email("email").alias("email"),
                    adult_total().alias("adult_total"), child_total().alias("child_total"),
                    rounded_total().alias("grand_total")))


def e_tickets(bookings: DataFrame, customers: DataFrame, schedules: DataFrame, packages: DataFrame,
              guides: DataFrame, extras: DataFrame | None = None) -> DataFrame:
    """E-ticket content per booking; per-booking extras (slot, accommodation, guide) override the defaults."""
    base = priced(bookings, schedules, packages, guides).join(
        customers.select("customer_id", F.col("full_name").alias("customer_name"), "phone"), "customer_id", "left")
    if extras is not None:
        base = base.join(extras.select("booking_id", F.col("time_slot").alias("x_slot"),
                                       F.col("accommodation").alias("x_acc"), F.col("guide_name").alias("x_guide")),
                         "booking_id", "left")
        g, a, s = guide_or("TBA", F.col("x_guide")), accommodation(F.col("x_acc")), time_slot(F.col("x_slot"))
    else:
        g, a, s = guide_or("TBA"), accommodation(), time_slot()
    return base.select("booking_id", "customer_name", "phone", "duration_days",
                       status_in("status", *CONFIRMED_STATUSES).alias("is_confirmed"), rounded_total().alias("total"),
                       g.alias("guide"), a.alias("accommodation"), s.alias("time_slot"))


def tickets_with_choices(bookings: DataFrame, extras: DataFrame, customers: DataFrame, schedules: DataFrame,
                         packages: DataFrame, guides: DataFrame) -> DataFrame:
    """One ticket per booking, showing the time slot, accommodation and guide stored at checkout.

    Stored slots are codes and match exactly; blank choices fall back to the defaults of :func:`e_tickets`.
    """
    slots = F.create_map(*[F.lit(x) for pair in TIME_SLOTS.items() for x in pair])
    chosen = extras.select("booking_id", F.try_element_at(slots, F.col("time_slot")).alias("_slot"),
                           strip_ws("accommodation").alias("_stay"), strip_ws("guide_name").alias("_guide"))
    people = customers.select("customer_id", F.col("full_name").alias("customer_name"), "phone")
    return (priced(bookings, schedules, packages, guides).join(chosen, "booking_id", "left")
            .join(people, "customer_id", "left")
            .select("booking_id", ticket_code().alias("ticket_code"), "customer_name", "phone",
                    english_name().alias("tour_name"), "departure_date", "return_date", rounded_total().alias("total"),
                    status_in("status", *CONFIRMED_STATUSES).alias("is_confirmed"),
                    guide_or("TBA", F.col("_guide")).alias("guide"),
                    accommodation(F.col("_stay")).alias("accommodation"),
                    F.coalesce("_slot", F.lit(DEFAULT_TIME_SLOT)).alias("time_slot"), stamp().alias("stamp")))


def departure_manifests(schedules: DataFrame, bookings: DataFrame, customers: DataFrame, packages: DataFrame,
                        guides: DataFrame, extras: DataFrame, from_date: date) -> DataFrame:
    """The passenger list of each departure from ``from_date`` on: one row per schedule, also an empty one.

    Passengers are the Approved and Confirmed bookings, by booking id.  Bookings of other
    departures drop out before anything is joined to them.
    """
    coming = schedules.where(F.col("departure_date") >= F.lit(from_date))
    slots = F.create_map(*[F.lit(x) for pair in TIME_SLOTS.items() for x in pair])
    travelling = (bookings.where(status_in("status", *CONFIRMED_STATUSES))
                  .join(coming.select("schedule_id"), "schedule_id", "left_semi")
                  .join(customers.select("customer_id", F.col("full_name").alias("customer_name"), "phone"),
                        "customer_id", "left")
                  .join(extras.select("booking_id", F.try_element_at(slots, F.col("time_slot")).alias("_slot")),
                        "booking_id", "left")
                  .withColumn("time_slot", F.coalesce("_slot", F.lit(DEFAULT_TIME_SLOT))))
    passenger = F.struct("booking_id", "customer_name", "phone", "num_adults", "num_children", "time_slot")
    lists = travelling.groupBy("schedule_id").agg(
        F.sort_array(F.collect_list(passenger)).alias("_passengers"),
        F.sum(F.col("num_adults").cast("long") + F.col("num_children")).alias("_headcount"))
    nobody = F.array().cast(lists.schema["_passengers"].dataType)
    return (schedule_dim(coming, packages, guides).join(lists, "schedule_id", "left")
            .select("schedule_id", "departure_date", english_name().alias("tour_name"), guide_or("TBA").alias("guide"),
                    F.coalesce("_headcount", F.lit(0).cast("long")).alias("headcount"),
                    F.coalesce("_passengers", nobody).alias("passengers")))


def payment_reconciliation(bookings: DataFrame, payments: DataFrame, schedules: DataFrame,
                           packages: DataFrame) -> DataFrame:
    """What each booking costs against the completed payments it received, and what follows from the difference.

    A cancelled booking costs nothing.  Payments are summed per booking before they are joined.
    """
    received = (payments.where(status_in("status", "Completed")).groupBy("booking_id")
                .agg(F.sum("amount").cast("decimal(22,2)").alias("_paid")))
    cancelled = status_in("status", "Cancelled")
    due = F.when(cancelled, F.lit(0)).otherwise(rounded_total()).cast("decimal(12,2)")
    paid, owed = F.col("paid"), F.col("due")
    finding = (F.when(cancelled & (paid > 0), F.lit("refund_due"))
               .when(status_in("status", *CONFIRMED_STATUSES) & (paid < owed), F.lit("ticket_unpaid"))
               .when(paid < owed, F.lit("underpaid")).when(paid > owed, F.lit("overpaid")).otherwise(F.lit("settled")))
    return (priced(bookings, schedules, packages).join(received, "booking_id", "left")
            .select("booking_id", "status", due.alias("due"),
                    F.coalesce("_paid", F.lit(0)).cast("decimal(22,2)").alias("paid"))
            .select("booking_id", "due", "paid", (paid - owed).cast("decimal(23,2)").alias("balance"),
                    finding.alias("finding")))


def verify_ticket_scans(scans: DataFrame, bookings: DataFrame, schedules: DataFrame, packages: DataFrame) -> DataFrame:
    """Each scanned booking id: not_found, unconfirmed or confirmed, with party and total."""
    ids = scans.select("booking_id").distinct()
    found = priced(bookings, schedules, packages).select(
        "booking_id", "status", (F.col("num_adults") + F.col("num_children")).alias("party"),
        rounded_total().alias("total"), F.lit(True).alias("_found"))
    return (ids.join(found, "booking_id", "left")
            .select("booking_id",
                    F.when(F.col("_found").isNull(), F.lit("not_found"))
                    .when(status_in("status", *CONFIRMED_STATUSES), F.lit("confirmed"))
                    .otherwise(F.lit("unconfirmed")).alias("result"),
                    "party", "total"))


def party_text(adults="num_adults", children="num_children") -> Column:
    a, c = F.col(adults), F.col(children)
    adult_part = F.concat(a.cast("string"), F.lit(" Adult"), F.when(a != 1, F.lit("s")).otherwise(F.lit("")))
    child_part = F.when(c > 0, F.concat(F.lit(" + "), c.cast("string"), F.lit(" Child"),
                                        F.when(c != 1, F.lit("ren")).otherwise(F.lit("")))).otherwise(F.lit(""))
    return F.concat(adult_part, child_part)


def duration_text(c="duration_days") -> Column:
    """'3 Days', '1 Day'; a missing or zero duration reads '1 Day'."""
    d = F.col(c)
    return (F.when(d.isNull() | (d == 0), F.lit("1 Day"))
            .otherwise(F.concat(d.cast("string"), F.lit(" Day"), F.when(d > 1, F.lit("s")).otherwise(F.lit("")))))


def status_label(c="status") -> Column:
    """The ticket's status badge: Confirmed, Reviewing, Pay Later, or the stored status."""
    return (F.when(status_in(c, *CONFIRMED_STATUSES), F.lit("Confirmed"))
            .when(status_in(c, "PendingReview"), F.lit("Reviewing"))
            .when(status_in(c, "PayLater"), F.lit("Pay Later"))
            .otherwise(F.col(c)))


def format_tickets(bookings: DataFrame, customers: DataFrame, schedules: DataFrame, packages: DataFrame) -> DataFrame:
    """Export-ready ticket text: code, price text, child price, dates, weekday, initials, party text,
    duration text, status label and payment stamp."""
    from tourspark.functions.columns import baht_text
    return (priced(bookings, schedules, packages)
            .join(customers.select("customer_id", "full_name"), "customer_id", "left")
            .select("booking_id", ticket_code().alias("ticket_code"), baht_text("price_per_person").alias("price_text"),
                    baht_text(F.bround(F.col("price_per_person") / 2, 0)).alias("child_price_text"),
                    F.date_format("departure_date", "dd MMM yyyy").alias("departure_text"),
                    F.date_format("return_date", "dd MMM yyyy").alias("return_text"),
                    F.date_format("departure_date", "EEEE").alias("weekday"),
                    F.upper(F.substring("full_name", 1, 2)).alias("initials"), party_text().alias("party"),
                    duration_text().alias("duration_text"), status_label().alias("status_label"),
                    stamp().alias("stamp")))


def payment_requests(bookings: DataFrame, schedules: DataFrame, packages: DataFrame, payee: str) -> DataFrame:
    """Amount due for every booking not yet Approved or Confirmed (Cancelled included): the QR payload input."""
    return (priced(bookings.where(~status_in("status", *CONFIRMED_STATUSES)), schedules, packages)
            .select("booking_id", ticket_code().alias("code"), F.lit(payee).alias("payee"),
                    rounded_total().alias("amount")))


def confirmation_outbox(bookings: DataFrame, customers: DataFrame, schedules: DataFrame, packages: DataFrame,
                        site_url: str, brand: str) -> DataFrame:
    """One confirmation message per Approved or Confirmed booking; the messages are only produced, not sent."""
    n = ticket_number()
    total_text = F.format_number(F.bround(party_total(), 0), 0)
    base = (priced(bookings.where(status_in("status", *CONFIRMED_STATUSES)), schedules, packages)
            .join(customers.select("customer_id", "full_name", "email"), "customer_id", "left"))
    body = F.format_string(
        "Dear %s,\nYour booking %s for %s is confirmed.\nDeparture: %s  Return: %s\nParty: %s\nTotal: %s THB\n"
        "Your e-ticket is attached.", F.col("full_name"), ticket_code(), english_name(),
        F.date_format("departure_date", "dd MMM yyyy"), F.date_format("return_date", "dd MMM yyyy"), party_text(),
        total_text)
    url = site_url.rstrip("/")
    return base.select(
        "booking_id", F.col("email").alias("recipient"),
        F.concat(F.lit(f"[{brand}] Booking Confirmed #"), n).alias("subject"),
        F.concat(F.lit(f"{url}/ticket/"), F.col("booking_id").cast("string"), F.lit("/pdf/")).alias("ticket_url"),
        F.concat(F.lit(f"{url}/ticket/"), F.col("booking_id").cast("string"), F.lit("/verify/")).alias("verify_url"),
        F.concat(F.lit("TourTicket_"), n, F.lit(".pdf")).alias("attachment"),
        total_text.alias("total_text"), body.alias("body"))


def booking_search(bookings: DataFrame, customers: DataFrame, schedules: DataFrame, packages: DataFrame,
                   query: str) -> DataFrame:
    """Bookings whose ticket code, customer name or tour name contains the query, ignoring case and spaces."""
    q = "".join((query or "").lower().split())
    base = (priced(bookings, schedules, packages)
            .join(customers.select("customer_id", F.col("full_name").alias("customer_name")), "customer_id", "left")
            .select("booking_id", "customer_name", english_name().alias("tour_name")))
    if not q:
        return base.withColumn("matched", F.lit(True))
    hit = (F.lower(ticket_code()).contains(q)
           | F.coalesce(lower_no_ws("customer_name").contains(q), F.lit(False))
           | F.coalesce(lower_no_ws("tour_name").contains(q), F.lit(False)))
    return base.where(hit).withColumn("matched", F.lit(True))


def ticket_table(bookings: DataFrame, customers: DataFrame, schedules: DataFrame, packages: DataFrame,
                 guides: DataFrame, extras: DataFrame | None = None) -> DataFrame:
    """The printable ticket of every Approved or Confirmed booking."""
    base = (priced(bookings.where(status_in("status", *CONFIRMED_STATUSES)), schedules, packages, guides)
            .join(customers.select("customer_id", F.col("full_name").alias("customer_name")), "customer_id", "left"))
    if extras is not None:
        base = base.join(extras.select("booking_id", F.col("time_slot").alias("x_slot"),
                                       F.col("accommodation").alias("x_acc"), F.col("guide_name").alias("x_guide")),
                         "booking_id", "left")
        g, a, s = guide_or("TBA", F.col("x_guide")), accommodation(F.col("x_acc")), time_slot(F.col("x_slot"))
    else:
        g, a, s = guide_or("TBA"), accommodation(), time_slot()
    return base.select("booking_id", ticket_code().alias("ticket_code"), "customer_name",
                       english_name().alias("tour_name"), "departure_date", "return_date",
                       rounded_total().alias("total"), g.alias("guide"), a.alias("accommodation"),
                       s.alias("time_slot"), stamp().alias("stamp"))


# Reference SQL (DuckDB).
_PRICED = """bookings b LEFT JOIN schedules s ON b.schedule_id = s.schedule_id
LEFT JOIN packages p ON s.package_id = p.package_id"""
_TOTAL = "CAST(b.num_adults * p.price_per_person + b.num_children * p.price_per_person * 0.5 AS DECIMAL(12,2))"

PRICE_BOOKINGS_SQL = f"""
SELECT b.booking_id, p.price_per_person AS price, b.num_adults * p.price_per_person AS adult_total,
       b.num_children * p.price_per_person * 0.5 AS child_total, {_TOTAL} AS total
FROM {_PRICED}
"""

CUSTOMER_TICKETS_SQL = f"""
SELECT b.customer_id, b.booking_id,
       row_number() OVER (PARTITION BY b.customer_id ORDER BY b.booking_id DESC) AS position,
       coalesce(p.tour_name_en, p.package_name) AS tour_name, s.departure_date, b.status,
       p.price_per_person AS unit_price, {_TOTAL} AS total, coalesce(g.full_name, '-') AS guide_name
FROM {_PRICED} LEFT JOIN guides g ON s.guide_id = g.guide_id
WHERE b.customer_id IN (SELECT customer_id FROM customers)
"""

BOOKING_INVOICES_SQL = f"""
SELECT b.booking_id, r.actor_id, b.customer_id, lower(trim(c.email)) AS email,
       b.num_adults * p.price_per_person AS adult_total, b.num_children * p.price_per_person * 0.5 AS child_total,
       {_TOTAL} AS grand_total
FROM (SELECT DISTINCT booking_id, actor_id FROM commands WHERE lower(trim(command)) = 'submit_payment') r
JOIN {_PRICED} ON r.booking_id = b.booking_id
LEFT JOIN customers c ON b.customer_id = c.customer_id
WHERE r.actor_id = b.customer_id OR lower(rtrim(b.status)) = 'pending'
"""

E_TICKETS_SQL = f"""
SELECT b.booking_id, c.full_name AS customer_name, c.phone, p.duration_days,
       lower(rtrim(b.status)) IN ('approved', 'confirmed') AS is_confirmed, {_TOTAL} AS total,
       CASE WHEN coalesce(trim(g.full_name), '') <> '' THEN g.full_name ELSE 'TBA' END AS guide,
       CASE WHEN p.duration_days > 1 THEN 'Included' ELSE 'Day Trip' END AS accommodation, '09:00 AM' AS time_slot
FROM {_PRICED} LEFT JOIN guides g ON s.guide_id = g.guide_id LEFT JOIN customers c ON b.customer_id = c.customer_id
"""


FORMAT_TICKETS_SQL = f"""
SELECT b.booking_id, 'TC-' || printf('%06d', b.booking_id) AS ticket_code,
       CASE WHEN CAST(trunc(p.price_per_person) AS BIGINT) >= 1000 THEN format('{{:,}}', CAST(trunc(p.price_per_person) AS BIGINT))
            ELSE CAST(CAST(trunc(p.price_per_person) AS BIGINT) AS VARCHAR) END AS price_text,
       dayname(s.departure_date) AS weekday, upper(substring(c.full_name, 1, 2)) AS initials,
       CAST(b.num_adults AS VARCHAR) || ' Adult' || CASE WHEN b.num_adults <> 1 THEN 's' ELSE '' END ||
       CASE WHEN b.num_children > 0 THEN ' + ' || CAST(b.num_children AS VARCHAR) || ' Child' ||
            CASE WHEN b.num_children <> 1 THEN 'ren' ELSE '' END ELSE '' END AS party,
       CASE lower(rtrim(b.status)) WHEN 'cancelled' THEN 'VOID' WHEN 'pending' THEN 'UNPAID' WHEN 'paylater' THEN 'UNPAID'
            WHEN 'pendingreview' THEN 'UNVERIFIED' WHEN 'approved' THEN 'PAID' WHEN 'confirmed' THEN 'PAID' END AS stamp
FROM {_PRICED} LEFT JOIN customers c ON b.customer_id = c.customer_id
"""

PAYMENT_REQUESTS_SQL = f"""
SELECT b.booking_id, 'TC-' || printf('%06d', b.booking_id) AS code,
       '0000000000' AS payee, {_TOTAL} AS amount
FROM {_PRICED} WHERE lower(rtrim(b.status)) NOT IN ('approved', 'confirmed')
"""

CONFIRMATION_OUTBOX_SQL = f"""
SELECT b.booking_id, c.email AS recipient,
       '[TourCo] Booking Confirmed #' || printf('%06d', b.booking_id) AS subject,
       'https://tours.example/ticket/' || CAST(b.booking_id AS VARCHAR) || '/pdf/' AS ticket_url,
       'https://tours.example/ticket/' || CAST(b.booking_id AS VARCHAR) || '/verify/' AS verify_url,
       'TourTicket_' || printf('%06d', b.booking_id) || '.pdf' AS attachment,
       format('{{:,}}', CAST(round_even(b.num_adults * p.price_per_person + b.num_children * p.price_per_person * 0.5, 0) AS BIGINT)) AS total_text
FROM {_PRICED} LEFT JOIN customers c ON b.customer_id = c.customer_id
WHERE lower(rtrim(b.status)) IN ('approved', 'confirmed')
"""

BOOKING_SEARCH_SQL = f"""
SELECT b.booking_id, c.full_name AS customer_name, coalesce(p.tour_name_en, p.package_name) AS tour_name, true AS matched
FROM {_PRICED} LEFT JOIN customers c ON b.customer_id = c.customer_id
WHERE contains(lower('TC-' || printf('%06d', b.booking_id)), 'kari')
   OR coalesce(contains(regexp_replace(lower(c.full_name), '\\s+', '', 'g'), 'kari'), false)
   OR coalesce(contains(regexp_replace(lower(coalesce(p.tour_name_en, p.package_name)), '\\s+', '', 'g'), 'kari'), false)
"""

TICKET_ISSUANCE_SQL = f"""
SELECT b.booking_id, 'TC-' || printf('%06d', b.booking_id) AS ticket_code,
       c.full_name AS customer_name, coalesce(p.tour_name_en, p.package_name) AS tour_name, s.departure_date, s.return_date,
       {_TOTAL} AS total, CASE WHEN coalesce(trim(g.full_name), '') <> '' THEN g.full_name ELSE 'TBA' END AS guide,
       CASE WHEN p.duration_days > 1 THEN 'Included' ELSE 'Day Trip' END AS accommodation, '09:00 AM' AS time_slot,
       'PAID' AS stamp
FROM {_PRICED} LEFT JOIN guides g ON s.guide_id = g.guide_id LEFT JOIN customers c ON b.customer_id = c.customer_id
WHERE lower(rtrim(b.status)) IN ('approved', 'confirmed')
"""

_TICKET_BASE_SQL = """FROM bookings b LEFT JOIN schedules s ON b.schedule_id = s.schedule_id
  LEFT JOIN packages p ON s.package_id = p.package_id LEFT JOIN guides g ON s.guide_id = g.guide_id
  LEFT JOIN customers c ON b.customer_id = c.customer_id LEFT JOIN booking_extras x ON b.booking_id = x.booking_id"""
_SLOT_SQL = "CASE x.time_slot WHEN 'afternoon' THEN '01:00 PM' WHEN 'sunset' THEN '04:00 PM' ELSE '09:00 AM' END"
_DUE_SQL = "CAST(b.num_adults * p.price_per_person + b.num_children * p.price_per_person * 0.5 AS DECIMAL(12,2))"

TICKETS_WITH_CHOICES_SQL = f"""
SELECT b.booking_id, 'TC-' || CASE WHEN b.booking_id > 999999 THEN CAST(b.booking_id AS VARCHAR)
                                   ELSE lpad(CAST(b.booking_id AS VARCHAR), 6, '0') END AS ticket_code,
       c.full_name AS customer_name, c.phone, coalesce(p.tour_name_en, p.package_name) AS tour_name,
       s.departure_date, s.return_date, {_DUE_SQL} AS total,
       lower(rtrim(b.status)) IN ('approved', 'confirmed') AS is_confirmed,
       coalesce(nullif(trim(x.guide_name), ''), nullif(g.full_name, ''), 'TBA') AS guide,
       coalesce(nullif(trim(x.accommodation), ''), CASE WHEN p.duration_days > 1 THEN 'Included' ELSE 'Day Trip' END) AS accommodation,
       {_SLOT_SQL} AS time_slot,
       CASE lower(rtrim(b.status)) WHEN 'approved' THEN 'PAID' WHEN 'confirmed' THEN 'PAID' WHEN 'cancelled' THEN 'VOID'
            WHEN 'pendingreview' THEN 'UNVERIFIED' ELSE 'UNPAID' END AS stamp
{_TICKET_BASE_SQL}
"""

DEPARTURE_MANIFESTS_SQL = f"""
WITH a AS (
  SELECT b.schedule_id, sum(b.num_adults + b.num_children) AS headcount,
         list({{'booking_id': b.booking_id, 'customer_name': c.full_name, 'phone': c.phone, 'num_adults': b.num_adults,
               'num_children': b.num_children, 'time_slot': {_SLOT_SQL}}} ORDER BY b.booking_id) AS passengers
  {_TICKET_BASE_SQL}
  WHERE lower(rtrim(b.status)) IN ('approved', 'confirmed') GROUP BY b.schedule_id)
SELECT s.schedule_id, s.departure_date, coalesce(p.tour_name_en, p.package_name) AS tour_name,
       coalesce(nullif(g.full_name, ''), 'TBA') AS guide, CAST(coalesce(a.headcount, 0) AS BIGINT) AS headcount,
       coalesce(a.passengers, []) AS passengers
FROM schedules s LEFT JOIN packages p ON s.package_id = p.package_id LEFT JOIN guides g ON s.guide_id = g.guide_id
LEFT JOIN a ON a.schedule_id = s.schedule_id WHERE s.departure_date >= DATE '2026-05-01'
"""

PAYMENT_RECONCILIATION_SQL = f"""
WITH r AS (
  SELECT b.booking_id, lower(rtrim(b.status)) AS st,
         CASE WHEN lower(rtrim(b.status)) = 'cancelled' THEN 0 ELSE {_DUE_SQL} END AS due, coalesce(m.paid, 0) AS paid
  FROM bookings b LEFT JOIN schedules s ON b.schedule_id = s.schedule_id LEFT JOIN packages p ON s.package_id = p.package_id
  LEFT JOIN (SELECT booking_id, sum(amount) AS paid FROM payments WHERE lower(rtrim(status)) = 'completed' GROUP BY booking_id) m
    ON m.booking_id = b.booking_id)
SELECT booking_id, due, paid, paid - due AS balance,
       CASE WHEN st = 'cancelled' AND paid > 0 THEN 'refund_due' WHEN st IN ('approved', 'confirmed') AND paid < due THEN 'ticket_unpaid'
            WHEN paid < due THEN 'underpaid' WHEN paid > due THEN 'overpaid' ELSE 'settled' END AS finding
FROM r
"""
