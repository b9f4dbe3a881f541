"""Catalog jobs: filters, categories, next departures, listings and the catalog refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tourspark.operators import catalog as c
from tourspark.plans import AS_OF
from tourspark.session import run_dir
from tourspark.sources.tables import Tables, write_snapshots

# Search terms of the published example page: a destination picker value and a free-text query.
EXAMPLE_DESTINATION_TERM = "  hat yai "
EXAMPLE_SEARCH_TERM = " Island "
LISTING_DESTINATION_TERM = "songkhla"
LISTING_SEARCH_TERM = "เกาะ"


def region_filter(spark: SparkSession, source: str) -> DataFrame:
    return c.region_filter(Tables(spark, source).packages).select(
        "package_id", "package_name", "tour_name_en", "destination", "destination_en", "price_per_person",
        "duration_days")


def destination_filter(spark: SparkSession, source: str) -> DataFrame:
    return c.destination_filter(Tables(spark, source).packages, EXAMPLE_DESTINATION_TERM).select(
        "package_id", "destination", "destination_en")


def package_search(spark: SparkSession, source: str) -> DataFrame:
    return c.package_search_result(Tables(spark, source).packages, EXAMPLE_SEARCH_TERM)


def classify_packages(spark: SparkSession, source: str) -> DataFrame:
    return c.classify_packages(Tables(spark, source).packages)


def localize_packages(spark: SparkSession, source: str) -> DataFrame:
    return c.localize_packages(Tables(spark, source).packages)


def next_departure(spark: SparkSession, source: str) -> DataFrame:
    return c.next_departure(Tables(spark, source).schedules, AS_OF)


def featured_packages(spark: SparkSession, source: str) -> DataFrame:
    return c.featured_packages(Tables(spark, source).packages)


def catalog_listing(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return c.catalog_listing(t.packages, t.schedules, t.bookings, AS_OF, LISTING_DESTINATION_TERM,
                             LISTING_SEARCH_TERM).select(
        "package_id", "category", "next_schedule_id", "next_departure", "seats_left")


def destination_facets(spark: SparkSession, source: str) -> DataFrame:
    return c.destination_facets(Tables(spark, source).packages)


def package_itineraries(spark: SparkSession, source: str) -> DataFrame:
    return c.package_itineraries(Tables(spark, source).packages)


def catalog_refresh(spark: SparkSession, source: str, as_of=AS_OF, target: str | None = None) -> DataFrame:
    """Publish the catalog for ``as_of`` and its destination facets as a new snapshot; return the catalog."""
    t = Tables(spark, source)
    page = c.catalog_page(t.packages, t.schedules, t.bookings, as_of).select(
        "package_id", "package_name", "destination", "category", "next_schedule_id", "next_departure",
        "seats_left", "featured")
    target = target or run_dir(spark, "catalog_refresh")
    folder = write_snapshots({"catalog": page, "destination_facets": c.destination_facets(t.packages)}, target)
    return spark.read.parquet(f"{folder}/catalog.parquet")
