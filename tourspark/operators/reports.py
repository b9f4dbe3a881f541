"""Seat, revenue and status reports behind the staff dashboard and the views.

Every report aggregates bookings *before* joining them to schedules and
packages: bookings are the largest table by far, so one partial aggregation per
schedule shrinks them about ten-fold before any join shuffle, and skewed
schedules are absorbed by the map-side combine.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourspark.functions.columns import (half, english_name, is_cancelled, party_total, rounded_total, status_in)
from tourspark.operators.ranking import balanced_position


def active_seats_by_schedule(bookings: DataFrame) -> DataFrame:
    """Per schedule with a non-cancelled booking: seats, adults, children and booking count."""
    return (bookings.where(~is_cancelled("status"))
            .groupBy("schedule_id")
            .agg(F.sum(F.col("num_adults") + F.col("num_children")).cast("long").alias("seats"),
                 F.sum("num_adults").cast("long").alias("adults"),
                 F.sum("num_children").cast("long").alias("children"),
                 F.count(F.lit(1)).alias("booking_count")))


def seats_booked(bookings: DataFrame) -> DataFrame:
    """Seats taken per schedule: adults plus children over bookings that are not cancelled."""
    return active_seats_by_schedule(bookings).select("schedule_id", "seats")


SEATS_BOOKED_SQL = """
SELECT schedule_id, CAST(SUM(num_adults + num_children) AS BIGINT) AS seats
FROM bookings WHERE lower(rtrim(status)) <> 'cancelled'
GROUP BY schedule_id
"""


def booking_summary(bookings: DataFrame) -> DataFrame:
    """One row: total bookings and the Pending, Confirmed and Cancelled counts (NULLs on an empty table)."""
    def n(status):
        return F.sum(F.when(status_in("status", status), 1).otherwise(0)).cast("long")
    return bookings.agg(F.count(F.lit(1)).alias("total_bookings"), n("Pending").alias("pending"),
                        n("Confirmed").alias("confirmed"), n("Cancelled").alias("cancelled"))


BOOKING_SUMMARY_SQL = """
SELECT COUNT(*) AS total_bookings,
       CAST(SUM(CASE WHEN lower(rtrim(status)) = 'pending' THEN 1 ELSE 0 END) AS BIGINT) AS pending,
       CAST(SUM(CASE WHEN lower(rtrim(status)) = 'confirmed' THEN 1 ELSE 0 END) AS BIGINT) AS confirmed,
       CAST(SUM(CASE WHEN lower(rtrim(status)) = 'cancelled' THEN 1 ELSE 0 END) AS BIGINT) AS cancelled
FROM bookings
"""


def package_revenue(bookings: DataFrame, schedules: DataFrame, packages: DataFrame) -> DataFrame:
    """Booked revenue and booking count per package, at the current price, unpaid bookings included.

    Revenue is price x (adults + children / 2) summed exactly; because the price
    is constant per package the sums of adults and children are taken first
    (per schedule, then per package) and multiplied once.
    """
    per_schedule = active_seats_by_schedule(bookings)
    per_package = (per_schedule.join(schedules.select("schedule_id", "package_id"), "schedule_id")
                   .groupBy("package_id")
                   .agg(F.sum("adults").alias("adults"), F.sum("children").alias("children"),
                        F.sum("booking_count").alias("booking_count")))
    return (per_package.join(packages.select("package_id", "package_name", "tour_name_en", "price_per_person"),
                             "package_id")
            .select("package_id", english_name().alias("tour_name"),
                    (F.col("adults") * F.col("price_per_person")
                     + F.col("children") * F.col("price_per_person") * half()).cast("decimal(34,3)").alias("revenue"),
                    "booking_count"))


PACKAGE_REVENUE_SQL = """
SELECT p.package_id, coalesce(p.tour_name_en, p.package_name) AS tour_name,
       CAST(SUM(b.num_adults * p.price_per_person + b.num_children * p.price_per_person * 0.5) AS DECIMAL(34,3)) AS revenue,
       COUNT(*) AS booking_count
FROM bookings b JOIN schedules s ON b.schedule_id = s.schedule_id
JOIN packages p ON s.package_id = p.package_id
WHERE lower(rtrim(b.status)) <> 'cancelled'
GROUP BY p.package_id, p.tour_name_en, p.package_name
"""

# Roles that see revenue on the dashboard.
REVENUE_ROLES = ("Admin", "Accounting")


def dashboard_kpis(bookings: DataFrame, customers: DataFrame, schedules: DataFrame, payments: DataFrame,
                   packages: DataFrame | None = None, role: str = "Admin", revenue: DataFrame | None = None) -> DataFrame:
    """The KPI row: bookings, customers, schedules, revenue (truncated per package) and pending payments.

    Each figure is a one-row aggregate; they are stacked with ``unionByName`` and
    folded into one row, which also gives exactly one row on empty tables.
    """
    def metric(df, name, value):
        return df.agg(value.alias("value")).select(F.lit(name).alias("metric"), F.col("value").cast("long"))

    parts = [metric(bookings, "total_bookings", F.count(F.lit(1))),
             metric(customers, "total_customers", F.count(F.lit(1))),
             metric(schedules, "total_schedules", F.count(F.lit(1))),
             metric(payments, "pending_payments",
                    F.sum(F.when(status_in("status", "Pending"), 1).otherwise(0)))]
    if role in REVENUE_ROLES:
        if revenue is None and packages is None:
            raise ValueError("packages (or a package revenue table) are needed for the revenue figure")
        rev = revenue if revenue is not None else package_revenue(bookings, schedules, packages)
        parts.append(metric(rev, "revenue", F.sum(F.col("revenue").cast("long"))))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    cols = ["total_bookings", "total_customers", "total_schedules", "revenue", "pending_payments"]
    return stacked.agg(*[F.coalesce(F.max(F.when(F.col("metric") == c, F.col("value"))), F.lit(0)).cast("long")
                         .alias(c) for c in cols])


DASHBOARD_KPIS_ADMIN_SQL = """
SELECT (SELECT COUNT(*) FROM bookings) AS total_bookings,
       (SELECT COUNT(*) FROM customers) AS total_customers,
       (SELECT COUNT(*) FROM schedules) AS total_schedules,
       CAST(coalesce((SELECT SUM(CAST(trunc(revenue) AS BIGINT)) FROM (
           SELECT SUM(b.num_adults * p.price_per_person + b.num_children * p.price_per_person * 0.5) AS revenue
           FROM bookings b JOIN schedules s ON b.schedule_id = s.schedule_id
           JOIN packages p ON s.package_id = p.package_id
           WHERE lower(rtrim(b.status)) <> 'cancelled' GROUP BY p.package_id)), 0) AS BIGINT) AS revenue,
       (SELECT COUNT(*) FROM payments WHERE lower(rtrim(status)) = 'pending') AS pending_payments
"""

DASHBOARD_KPIS_SALES_SQL = """
SELECT (SELECT COUNT(*) FROM bookings) AS total_bookings,
       (SELECT COUNT(*) FROM customers) AS total_customers,
       (SELECT COUNT(*) FROM schedules) AS total_schedules,
       CAST(0 AS BIGINT) AS revenue,
       (SELECT COUNT(*) FROM payments WHERE lower(rtrim(status)) = 'pending') AS pending_payments
"""


def schedule_dim(schedules: DataFrame, packages: DataFrame, guides: DataFrame | None = None,
                 package_cols=("package_name", "tour_name_en", "destination", "destination_en",
                               "price_per_person", "duration_days")) -> DataFrame:
    """Schedules with their package columns and guide name (NULL without a guide)."""
    dim = schedules.join(packages.select("package_id", *package_cols), "package_id", "left")
    if guides is not None:
        dim = dim.join(guides.select("guide_id", F.col("full_name").alias("guide_full_name")), "guide_id", "left")
    return dim


AVAILABILITY_VARIANTS = ("bilingual", "base", "image")


def schedule_availability(schedules: DataFrame, packages: DataFrame, guides: DataFrame,
                          bookings: DataFrame, variant: str = "bilingual") -> DataFrame:
    """Per schedule: tour, destination, dates, capacity, free seats, price and guide.

    Three layouts of the availability view exist:

    * ``bilingual`` (the default): native tour and destination, English columns
      falling back to native text on NULL, guide '-' without a guide;
    * ``base``: English-first tour and destination, the raw English columns, guide '-';
    * ``image``: English-first throughout, guide 'TBA', plus the image URL ('' when NULL).

    Free seats = capacity minus non-cancelled seats (0 when none); it may be negative.
    """
    if variant not in AVAILABILITY_VARIANTS:
        raise ValueError(f"unknown availability variant {variant!r}; expected one of {AVAILABILITY_VARIANTS}")
    seats = seats_booked(bookings)
    dim = schedule_dim(schedules, packages, guides, package_cols=(
        "package_name", "tour_name_en", "destination", "destination_en", "price_per_person", "image_url"))
    en_name, en_dest = english_name(), F.coalesce(F.col("destination_en"), F.col("destination"))
    if variant == "bilingual":
        names = [F.col("package_name").alias("tour_name"), F.col("destination"), en_name.alias("tour_name_en"),
                 en_dest.alias("destination_en")]
        guide = F.when(F.col("guide_id").isNull(), F.lit("-")).otherwise(F.col("guide_full_name"))
    elif variant == "base":
        names = [en_name.alias("tour_name"), en_dest.alias("destination"), F.col("tour_name_en"),
                 F.col("destination_en")]
        guide = F.coalesce(F.col("guide_full_name"), F.lit("-"))
    else:
        names = [en_name.alias("tour_name"), en_dest.alias("destination"), en_name.alias("tour_name_en"),
                 en_dest.alias("destination_en")]
        guide = F.coalesce(F.col("guide_full_name"), F.lit("TBA"))
    extra = [F.coalesce(F.col("image_url"), F.lit("")).alias("image_url")] if variant == "image" else []
    out = (dim.join(seats, "schedule_id", "left")
           .select("schedule_id", "package_id", names[0], names[1], "departure_date", "return_date",
                   F.col("total_seats").alias("capacity"),
                   (F.col("total_seats") - F.coalesce(F.col("seats"), F.lit(0))).cast("long").alias("available"),
                   F.col("price_per_person").alias("price"), guide.alias("guide_name"), names[2], names[3], *extra))
    return out


SCHEDULE_AVAILABILITY_SQL = """
SELECT s.schedule_id, s.package_id, p.package_name AS tour_name, p.destination, s.departure_date, s.return_date,
       s.total_seats AS capacity, CAST(s.total_seats - coalesce(bk.seats, 0) AS BIGINT) AS available,
       p.price_per_person AS price, CASE WHEN s.guide_id IS NULL THEN '-' ELSE g.full_name END AS guide_name,
       coalesce(p.tour_name_en, p.package_name) AS tour_name_en, coalesce(p.destination_en, p.destination) AS destination_en
FROM schedules s JOIN packages p ON s.package_id = p.package_id
LEFT JOIN guides g ON s.guide_id = g.guide_id
LEFT JOIN (SELECT schedule_id, SUM(num_adults + num_children) AS seats FROM bookings
           WHERE lower(rtrim(status)) <> 'cancelled' GROUP BY schedule_id) bk ON bk.schedule_id = s.schedule_id
"""


def booking_details(bookings: DataFrame, customers: DataFrame, schedules: DataFrame, packages: DataFrame,
                    guides: DataFrame) -> DataFrame:
    """One row per booking (cancelled included) with customer, tour, dates, status, party, unrounded total, guide."""
    dim = schedule_dim(schedules, packages, guides)
    return (bookings.join(dim, "schedule_id", "left")
            .join(customers.select("customer_id", F.col("full_name").alias("customer_name")), "customer_id", "left")
            .select("booking_id", "customer_id", "customer_name", english_name().alias("tour_name"),
                    F.coalesce(F.col("destination_en"), F.col("destination")).alias("destination"),
                    "departure_date", "return_date", "status", "num_adults", "num_children",
                    party_total().alias("total"),
                    F.when(F.col("guide_id").isNull(), F.lit("-")).otherwise(F.col("guide_full_name"))
                    .alias("guide_name")))


BOOKING_DETAILS_SQL = """
SELECT b.booking_id, b.customer_id, c.full_name AS customer_name, coalesce(p.tour_name_en, p.package_name) AS tour_name,
       coalesce(p.destination_en, p.destination) AS destination, s.departure_date, s.return_date, b.status,
       b.num_adults, b.num_children,
       b.num_adults * p.price_per_person + b.num_children * p.price_per_person * 0.5 AS total,
       CASE WHEN s.guide_id IS NULL THEN '-' ELSE g.full_name END AS guide_name
FROM bookings b LEFT JOIN customers c ON b.customer_id = c.customer_id
LEFT JOIN schedules s ON b.schedule_id = s.schedule_id
LEFT JOIN packages p ON s.package_id = p.package_id
LEFT JOIN guides g ON s.guide_id = g.guide_id
"""


def pending_approvals(bookings: DataFrame, customers: DataFrame, schedules: DataFrame,
                      packages: DataFrame) -> DataFrame:
    """Bookings awaiting payment review, with customer, native package name, rounded total; newest id first."""
    queue = (bookings.where(status_in("status", "PendingReview"))
             .join(schedules.select("schedule_id", "package_id"), "schedule_id")
             .join(packages.select("package_id", "package_name", "price_per_person"), "package_id")
             .join(customers.select("customer_id", F.col("full_name").alias("customer_name")), "customer_id")
             .select("booking_id", "customer_name", "package_name", rounded_total().alias("total")))
    return balanced_position(queue, ["booking_id"], descending=True)


PENDING_APPROVALS_SQL = """
SELECT b.booking_id, c.full_name AS customer_name, p.package_name,
       CAST(b.num_adults * p.price_per_person + b.num_children * p.price_per_person * 0.5 AS DECIMAL(12,2)) AS total,
       row_number() OVER (ORDER BY b.booking_id DESC) AS position
FROM bookings b JOIN schedules s ON b.schedule_id = s.schedule_id
JOIN packages p ON s.package_id = p.package_id JOIN customers c ON b.customer_id = c.customer_id
WHERE lower(rtrim(b.status)) = 'pendingreview'
"""


def recent_bookings(bookings: DataFrame, customers: DataFrame, schedules: DataFrame, packages: DataFrame,
                    n: int = 10) -> DataFrame:
    """The ``n`` highest booking ids (a distributed top-k), then joined to names for those rows only."""
    top = bookings.select("booking_id", "customer_id", "schedule_id", "status").orderBy(F.col("booking_id").desc()).limit(n)
    return (top.join(schedules.select("schedule_id", "package_id", "departure_date"), "schedule_id", "left")
            .join(packages.select("package_id", "package_name", "tour_name_en"), "package_id", "left")
            .join(customers.select("customer_id", F.col("full_name").alias("customer_name")), "customer_id", "left")
            .select("booking_id", "customer_name", english_name().alias("tour_name"), "departure_date", "status"))


RECENT_BOOKINGS_SQL = """
SELECT b.booking_id, c.full_name AS customer_name, coalesce(p.tour_name_en, p.package_name) AS tour_name,
       s.departure_date, b.status
FROM (SELECT * FROM bookings ORDER BY booking_id DESC LIMIT 10) b
LEFT JOIN customers c ON b.customer_id = c.customer_id
LEFT JOIN schedules s ON b.schedule_id = s.schedule_id
LEFT JOIN packages p ON s.package_id = p.package_id
"""


def upcoming_schedules(schedules: DataFrame, guides: DataFrame, bookings: DataFrame, as_of) -> DataFrame:
    """Departures on or after ``as_of`` with guide, booking rows (any status) and capacity minus those rows."""
    rows = bookings.groupBy("schedule_id").agg(F.count(F.lit(1)).alias("booking_rows"))
    return (schedules.where(F.col("departure_date") >= F.lit(as_of).cast("date"))
            .join(guides.select("guide_id", F.col("full_name").alias("guide_name")), "guide_id", "left")
            .join(rows, "schedule_id", "left")
            .select("schedule_id", "package_id", "departure_date", "guide_name",
                    F.coalesce(F.col("booking_rows"), F.lit(0)).alias("booking_rows"),
                    (F.col("total_seats") - F.coalesce(F.col("booking_rows"), F.lit(0))).alias("seats_left")))


UPCOMING_SCHEDULES_SQL = """
SELECT s.schedule_id, s.package_id, s.departure_date, g.full_name AS guide_name,
       coalesce(r.n, 0) AS booking_rows, s.total_seats - coalesce(r.n, 0) AS seats_left
FROM schedules s LEFT JOIN guides g ON s.guide_id = g.guide_id
LEFT JOIN (SELECT schedule_id, COUNT(*) AS n FROM bookings GROUP BY schedule_id) r ON r.schedule_id = s.schedule_id
WHERE s.departure_date >= DATE '2026-05-01'
"""


def overbooked_schedules(schedules: DataFrame, bookings: DataFrame, packages: DataFrame) -> DataFrame:
    """Schedules whose non-cancelled seats exceed capacity, with the excess and the bookings involved."""
    seats = active_seats_by_schedule(bookings)
    return (seats.join(schedules.select("schedule_id", "package_id", "departure_date", "total_seats"), "schedule_id")
            .where(F.col("seats") > F.col("total_seats"))
            .join(packages.select("package_id", "package_name", "tour_name_en"), "package_id", "left")
            .select("schedule_id", english_name().alias("tour_name"), "departure_date", "total_seats", "seats",
                    (F.col("seats") - F.col("total_seats")).alias("excess"), "booking_count"))


OVERBOOKED_SCHEDULES_SQL = """
SELECT s.schedule_id, coalesce(p.tour_name_en, p.package_name) AS tour_name, s.departure_date, s.total_seats,
       k.seats, k.seats - s.total_seats AS excess, k.booking_count
FROM schedules s
JOIN (SELECT schedule_id, CAST(SUM(num_adults + num_children) AS BIGINT) AS seats, COUNT(*) AS booking_count
      FROM bookings WHERE lower(rtrim(status)) <> 'cancelled' GROUP BY schedule_id) k ON k.schedule_id = s.schedule_id
LEFT JOIN packages p ON s.package_id = p.package_id
WHERE k.seats > s.total_seats
"""


def booking_options(customers: DataFrame, schedules: DataFrame, packages: DataFrame,
                    bookings: DataFrame) -> DataFrame:
    """Admin booking-form choices: customers as 'name (email)' and schedules with ISO dates and free seats."""
    cust = customers.select(F.lit("customer").alias("kind"), F.col("customer_id").alias("id"),
                            F.concat(F.col("full_name"), F.lit(" ("), F.col("email"), F.lit(")")).alias("label"),
                            F.lit(None).cast("long").alias("free_seats"), F.lit(None).cast("boolean").alias("is_full"))
    seats = seats_booked(bookings)
    sched = (schedules.join(packages.select("package_id", "package_name", "tour_name_en"), "package_id", "left")
             .join(seats, "schedule_id", "left")
             .withColumn("free_seats", (F.col("total_seats") - F.coalesce(F.col("seats"), F.lit(0))).cast("long"))
             .select(F.lit("schedule").alias("kind"), F.col("schedule_id").alias("id"),
                     F.concat_ws(" ", english_name(), F.date_format("departure_date", "yyyy-MM-dd"), F.lit("-"),
                                 F.date_format("return_date", "yyyy-MM-dd")).alias("label"),
                     "free_seats", (F.col("free_seats") == 0).alias("is_full")))
    return cust.unionByName(sched)


BOOKING_OPTIONS_SQL = """
SELECT 'customer' AS kind, customer_id AS id, full_name || ' (' || email || ')' AS label,
       CAST(NULL AS BIGINT) AS free_seats, CAST(NULL AS BOOLEAN) AS is_full FROM customers
UNION ALL
SELECT 'schedule', s.schedule_id,
       concat_ws(' ', coalesce(p.tour_name_en, p.package_name), strftime(s.departure_date, '%Y-%m-%d'), '-',
                 strftime(s.return_date, '%Y-%m-%d')),
       CAST(s.total_seats - coalesce(k.seats, 0) AS BIGINT), s.total_seats - coalesce(k.seats, 0) = 0
FROM schedules s LEFT JOIN packages p ON s.package_id = p.package_id
LEFT JOIN (SELECT schedule_id, SUM(num_adults + num_children) AS seats FROM bookings
           WHERE lower(rtrim(status)) <> 'cancelled' GROUP BY schedule_id) k ON k.schedule_id = s.schedule_id
"""

