"""Tour catalog: region rule, user filters, categories, next departure and listings.

All matching is case-insensitive literal substring search (``contains`` on
lowercased text, never ``LIKE``, so ``%`` and ``_`` in a user's term stay
literal).  NULL text never matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tourspark.functions.columns import contains_any_ci, contains_ci, english_destination, english_name
from tourspark.operators.ranking import balanced_position

# Home-province rule: English destination terms that include a package.
REGION_INCLUDE_EN = ["Songkhla", "Samila", "Hat Yai", "Koh Yor", "Sadao"]
# Native destination terms that include a package.
REGION_INCLUDE_NATIVE = ["สงขลา", "หาดใหญ่", "เกาะยอ", "สมิหลา"]
# Neighbouring provinces: a package naming one in its name or destination is excluded.
REGION_EXCLUDE = ["พัทลุง", "นครศรีธรรมราช", "ปัตตานี", "ยะลา", "นราธิวาส", "สตูล"]

# Category keyword lists, checked in this order; the first list that matches wins.
CATEGORY_KEYWORDS = [
    ("nature", ["beach", "island", "koh", "samila", "เกาะ", "หาด", "ทะเล", "ธรรมชาติ", "lake", "ทะเลสาบ"]),
    ("city", ["old town", "เมืองเก่า", "heritage", "วัด", "ประวัติ", "pattani", "songkhla", "สงขลา", "ปัตตานี"]),
    ("local", ["hat yai", "หาดใหญ่", "ช้อปปิ้ง", "local", "market", "ตลาด", "seafood", "ซีฟู้ด", "border"]),
]

FEATURED_LABEL = "Best Seller"


def region_rule() -> Column:
    include = contains_any_ci("destination_en", REGION_INCLUDE_EN) | contains_any_ci("destination", REGION_INCLUDE_NATIVE)
    exclude = contains_any_ci("package_name", REGION_EXCLUDE) | contains_any_ci("destination", REGION_EXCLUDE)
    return include & ~exclude


def region_filter(packages: DataFrame) -> DataFrame:
    """Packages of the home province, by include and exclude place terms."""
    return packages.where(region_rule())


def _term(term: str | None) -> str:
    return (term or "").strip()


def destination_filter(packages: DataFrame, term: str | None) -> DataFrame:
    """Packages whose native or English destination contains the trimmed term; a blank term keeps all."""
    t = _term(term)
    if not t:
        return packages
    return packages.where(contains_ci("destination", t) | contains_ci("destination_en", t))


SEARCH_COLUMNS = ["package_name", "tour_name_en", "destination", "destination_en"]


def package_search(packages: DataFrame, q: str | None) -> DataFrame:
    """Packages whose names or destinations contain the trimmed query; adds ``matched_in``."""
    t = _term(q)
    if not t:
        return packages.withColumn("matched_in", F.lit(None).cast("string"))
    matched = None
    for c in SEARCH_COLUMNS:
        matched = (F.when(contains_ci(c, t), F.lit(c)) if matched is None
                   else matched.when(contains_ci(c, t), F.lit(c)))
    return packages.withColumn("matched_in", matched).where(F.col("matched_in").isNotNull())


def category() -> Column:
    """First keyword list found in lower(package_name || ' ' || destination), else 'other'."""
    text = F.concat(F.col("package_name"), F.lit(" "), F.col("destination"))
    expr = None
    for name, words in CATEGORY_KEYWORDS:
        cond = contains_any_ci(text, words)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("other"))


def classify_packages(packages: DataFrame) -> DataFrame:
    return packages.select("package_id", category().alias("category"))


def localize_packages(packages: DataFrame) -> DataFrame:
    """English display name and destination, falling back to native text only on NULL."""
    return packages.select("package_id", english_name().alias("name"), english_destination().alias("destination"))


def next_departure(schedules: DataFrame, as_of) -> DataFrame:
    """Per package, the earliest schedule departing on or after ``as_of`` (ties to the lower id).

    A ``min`` over (date, id, seats) structs is a plain hash aggregate with a
    map-side partial step, so a package with very many departures costs no more
    than others.
    """
    first = (schedules.where(F.col("departure_date") >= F.lit(as_of).cast("date"))
             .groupBy("package_id")
             .agg(F.min(F.struct("departure_date", "schedule_id", "total_seats")).alias("n")))
    return first.select("package_id", F.col("n.schedule_id").alias("schedule_id"),
                        F.col("n.departure_date").alias("departure_date"), F.col("n.total_seats").alias("total_seats"))


def featured_packages(packages: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` lowest package ids of the region-filtered listing, ranked, labelled 'Best Seller'."""
    top = region_filter(packages).select("package_id").orderBy("package_id").limit(n)
    return top.select("package_id", F.row_number().over(Window.orderBy("package_id")).cast("int").alias("rank"),
                      F.lit(FEATURED_LABEL).alias("label"))


def booking_rows_by_package(bookings: DataFrame, schedules: DataFrame) -> DataFrame:
    """Number of booking rows, any status, per package (counted per schedule first)."""
    per_schedule = bookings.groupBy("schedule_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_schedule.join(schedules.select("schedule_id", "package_id"), "schedule_id")
            .groupBy("package_id").agg(F.sum("n").alias("package_booking_rows")))


def with_next_departure(listing: DataFrame, schedules: DataFrame, bookings: DataFrame, as_of) -> DataFrame:
    """Adds next_schedule_id, next_departure and seats_left (next capacity minus package-wide booking rows)."""
    nxt = next_departure(schedules, as_of).select(
        "package_id", F.col("schedule_id").alias("next_schedule_id"), F.col("departure_date").alias("next_departure"),
        F.col("total_seats").alias("next_seats"))
    rows = booking_rows_by_package(bookings, schedules)
    return (listing.join(nxt, "package_id", "left").join(rows, "package_id", "left")
            .withColumn("seats_left", F.when(F.col("next_schedule_id").isNotNull(),
                                             (F.col("next_seats") - F.coalesce(F.col("package_booking_rows"), F.lit(0)))
                                             .cast("long")))
            .drop("next_seats", "package_booking_rows"))


def catalog_listing(packages: DataFrame, schedules: DataFrame, bookings: DataFrame, as_of,
                    destination: str | None = None, q: str | None = None) -> DataFrame:
    """Catalog page: region rule, destination term, search term, category, next departure, seats left."""
    kept = package_search(destination_filter(region_filter(packages), destination), q).drop("matched_in")
    kept = kept.select("package_id", "package_name", "destination", category().alias("category"))
    return with_next_departure(kept, schedules, bookings, as_of)


def catalog_page(packages: DataFrame, schedules: DataFrame, bookings: DataFrame, as_of, featured: int = 3) -> DataFrame:
    """The published catalog: region-filtered packages with category, next departure, seats left, featured flag."""
    listing = catalog_listing(packages, schedules, bookings, as_of)
    top = featured_packages(packages, featured).select("package_id", F.lit(True).alias("featured"))
    return (listing.join(F.broadcast(top), "package_id", "left")
            .withColumn("featured", F.coalesce(F.col("featured"), F.lit(False))))


def destination_facets(packages: DataFrame) -> DataFrame:
    """Distinct native destinations of the region-filtered catalog, ranked by code point order."""
    distinct = region_filter(packages).select("destination").distinct()
    ranked = balanced_position(distinct, ["destination"], name="rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


# Longest itinerary shown, in days.
MAX_ITINERARY_DAYS = 5


def package_gallery(packages: DataFrame, stock_images: list[str]) -> DataFrame:
    """Gallery per package: its own image (when not NULL or ''), then the stock images."""
    own = F.array_compact(F.array(F.when(F.col("image_url") != "", F.col("image_url"))))
    stock = F.array(*[F.lit(x) for x in stock_images]) if stock_images else F.array().cast("array<string>")
    return packages.select("package_id", F.concat(own, stock).alias("gallery"))


def package_itineraries(packages: DataFrame, max_days: int = MAX_ITINERARY_DAYS) -> DataFrame:
    """One row per (package, day) for days 1..min(duration, 5); NULL, zero or negative duration is one day."""
    days = F.when(F.col("duration_days").isNull() | (F.col("duration_days") <= 0), F.lit(1)) \
        .otherwise(F.least(F.col("duration_days"), F.lit(max_days)))
    has_image = F.coalesce(F.col("image_url") != "", F.lit(False))
    return packages.select("package_id", F.explode(F.sequence(F.lit(1), days)).alias("day_no"),
                           has_image.alias("has_image"))


def package_search_result(packages: DataFrame, q: str | None) -> DataFrame:
    return package_search(packages, q).select("package_id", "package_name", "tour_name_en", "matched_in")


# Reference SQL (DuckDB) for the catalog queries.
_REGION_SQL = """(
  (coalesce(contains(lower(destination_en), 'songkhla'), false) OR coalesce(contains(lower(destination_en), 'samila'), false)
   OR coalesce(contains(lower(destination_en), 'hat yai'), false) OR coalesce(contains(lower(destination_en), 'koh yor'), false)
   OR coalesce(contains(lower(destination_en), 'sadao'), false)
   OR coalesce(contains(destination, 'สงขลา'), false) OR coalesce(contains(destination, 'หาดใหญ่'), false)
   OR coalesce(contains(destination, 'เกาะยอ'), false) OR coalesce(contains(destination, 'สมิหลา'), false))
  AND NOT (coalesce(regexp_matches(package_name, 'พัทลุง|นครศรีธรรมราช|ปัตตานี|ยะลา|นราธิวาส|สตูล'), false)
        OR coalesce(regexp_matches(destination, 'พัทลุง|นครศรีธรรมราช|ปัตตานี|ยะลา|นราธิวาส|สตูล'), false)))"""

_CATEGORY_SQL = """CASE
  WHEN regexp_matches(lower(package_name || ' ' || destination), 'beach|island|koh|samila|เกาะ|หาด|ทะเล|ธรรมชาติ|lake|ทะเลสาบ') THEN 'nature'
  WHEN regexp_matches(lower(package_name || ' ' || destination), 'old town|เมืองเก่า|heritage|วัด|ประวัติ|pattani|songkhla|สงขลา|ปัตตานี') THEN 'city'
  WHEN regexp_matches(lower(package_name || ' ' || destination), 'hat yai|หาดใหญ่|ช้อปปิ้ง|local|market|ตลาด|seafood|ซีฟู้ด|border') THEN 'local'
  ELSE 'other' END"""

REGION_FILTER_SQL = f"""
SELECT package_id, package_name, tour_name_en, destination, destination_en, price_per_person, duration_days
FROM packages WHERE {_REGION_SQL}
"""

DESTINATION_FILTER_SQL = """
SELECT package_id, destination, destination_en FROM packages
WHERE coalesce(contains(lower(destination), 'hat yai'), false) OR coalesce(contains(lower(destination_en), 'hat yai'), false)
"""

PACKAGE_SEARCH_SQL = """
SELECT package_id, package_name, tour_name_en,
  CASE WHEN contains(lower(package_name), 'island') THEN 'package_name'
       WHEN contains(lower(tour_name_en), 'island') THEN 'tour_name_en'
       WHEN contains(lower(destination), 'island') THEN 'destination'
       ELSE 'destination_en' END AS matched_in
FROM packages
WHERE coalesce(contains(lower(package_name), 'island'), false) OR coalesce(contains(lower(tour_name_en), 'island'), false)
   OR coalesce(contains(lower(destination), 'island'), false) OR coalesce(contains(lower(destination_en), 'island'), false)
"""

CLASSIFY_PACKAGES_SQL = f"SELECT package_id, {_CATEGORY_SQL} AS category FROM packages"

LOCALIZE_PACKAGES_SQL = """
SELECT package_id, coalesce(tour_name_en, package_name) AS name, coalesce(destination_en, destination) AS destination
FROM packages
"""

NEXT_DEPARTURE_SQL = """
SELECT package_id, schedule_id, departure_date, total_seats FROM (
  SELECT *, row_number() OVER (PARTITION BY package_id ORDER BY departure_date, schedule_id) AS rn
  FROM schedules WHERE departure_date >= DATE '2026-05-01') WHERE rn = 1
"""

FEATURED_PACKAGES_SQL = f"""
SELECT package_id, CAST(row_number() OVER (ORDER BY package_id) AS INTEGER) AS rank, 'Best Seller' AS label
FROM (SELECT package_id FROM packages WHERE {_REGION_SQL} ORDER BY package_id LIMIT 3)
"""

_NEXT_AND_ROWS_SQL = """
LEFT JOIN (SELECT package_id, schedule_id AS next_schedule_id, departure_date AS next_departure, total_seats AS next_seats
           FROM (SELECT *, row_number() OVER (PARTITION BY package_id ORDER BY departure_date, schedule_id) AS rn
                 FROM schedules WHERE departure_date >= DATE '2026-05-01') WHERE rn = 1) n ON n.package_id = k.package_id
LEFT JOIN (SELECT s.package_id, COUNT(*) AS rows_n FROM bookings b JOIN schedules s ON b.schedule_id = s.schedule_id
           GROUP BY s.package_id) r ON r.package_id = k.package_id
"""

CATALOG_LISTING_SQL = f"""
SELECT k.package_id, k.category, n.next_schedule_id, n.next_departure,
       CASE WHEN n.next_schedule_id IS NOT NULL THEN CAST(n.next_seats - coalesce(r.rows_n, 0) AS BIGINT) END AS seats_left
FROM (SELECT package_id, {_CATEGORY_SQL} AS category FROM packages
      WHERE {_REGION_SQL}
        AND (coalesce(contains(lower(destination), 'songkhla'), false) OR coalesce(contains(lower(destination_en), 'songkhla'), false))
        AND (coalesce(contains(lower(package_name), 'เกาะ'), false) OR coalesce(contains(lower(tour_name_en), 'เกาะ'), false)
             OR coalesce(contains(lower(destination), 'เกาะ'), false) OR coalesce(contains(lower(destination_en), 'เกาะ'), false))) k
{_NEXT_AND_ROWS_SQL}
"""

CATALOG_PAGE_SQL = f"""
SELECT k.package_id, k.package_name, k.destination, k.category, n.next_schedule_id, n.next_departure,
       CASE WHEN n.next_schedule_id IS NOT NULL THEN CAST(n.next_seats - coalesce(r.rows_n, 0) AS BIGINT) END AS seats_left,
       k.package_id IN (SELECT package_id FROM packages WHERE {_REGION_SQL} ORDER BY package_id LIMIT 3) AS featured
FROM (SELECT package_id, package_name, destination, {_CATEGORY_SQL} AS category FROM packages WHERE {_REGION_SQL}) k
{_NEXT_AND_ROWS_SQL}
"""

DESTINATION_FACETS_SQL = f"""
SELECT destination, CAST(row_number() OVER (ORDER BY destination COLLATE "binary") AS INTEGER) AS rank
FROM (SELECT DISTINCT destination FROM packages WHERE {_REGION_SQL})
"""

PACKAGE_ITINERARIES_SQL = """
SELECT package_id, CAST(d AS INTEGER) AS day_no, coalesce(image_url <> '', false) AS has_image
FROM packages, range(1, (CASE WHEN duration_days IS NULL OR duration_days <= 0 THEN 1 ELSE least(duration_days, 5) END) + 1) t(d)
"""
