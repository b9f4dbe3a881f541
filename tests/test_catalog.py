"""Catalog jobs against reference SQL, plus golden cases on hand-built packages."""

from datetime import date
from decimal import Decimal

import pytest

from tests.conftest import assert_same, duck_views, sf_dir
from tourspark.operators import catalog as c
from tourspark.plans import catalog as jobs

CASES = [
    (jobs.region_filter, c.REGION_FILTER_SQL),
    (jobs.destination_filter, c.DESTINATION_FILTER_SQL),
    (jobs.package_search, c.PACKAGE_SEARCH_SQL),
    (jobs.classify_packages, c.CLASSIFY_PACKAGES_SQL),
    (jobs.localize_packages, c.LOCALIZE_PACKAGES_SQL),
    (jobs.next_departure, c.NEXT_DEPARTURE_SQL),
    (jobs.featured_packages, c.FEATURED_PACKAGES_SQL),
    (jobs.catalog_listing, c.CATALOG_LISTING_SQL),
    (jobs.destination_facets, c.DESTINATION_FACETS_SQL),
    (jobs.package_itineraries, c.PACKAGE_ITINERARIES_SQL),
    (jobs.catalog_refresh, c.CATALOG_PAGE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_reference_sql(spark, sf, job, sql):
    folder = sf_dir(sf)
    assert_same(job(spark, folder), duck_views(folder), sql)


def _packages(spark):
    rows = [
        (1, "สงขลา เมืองเก่า 1 วัน", "Songkhla Old Town 1D", "สงขลา", "Songkhla", Decimal("1200.00"), 1),
        (2, "หาดใหญ่ ช้อปปิ้ง 1 วัน", "Hat Yai Shopping 1D", "หาดใหญ่ สงขลา", "Hat Yai, Songkhla", Decimal("900.00"), 1),
        (5, "สตูล เกาะตะรุเตา 3 วัน", "Satun Tarutao 3D", "สตูล", "Satun", Decimal("5900.00"), 3),
        (6, "ปัตตานี ประวัติศาสตร์ 1 วัน", "Pattani Heritage 1D", "ปัตตานี", "Pattani", Decimal("1300.00"), 1),
        (7, "นครศรีธรรมราช 2 วัน", "Nakhon Si Thammarat 2D", "นครศรีธรรมราช", "Nakhon Si Thammarat", Decimal("3200.00"), 2),
        (8, "สงขลา-พัทลุง ธรรมชาติ 2 วัน", "Songkhla-Phatthalung 2D", "สงขลา-พัทลุง", "Songkhla-Phatthalung", Decimal("2500.00"), 2),
        (9, "100%_deal", None, "x", None, Decimal("1.00"), None),
    ]
    return spark.createDataFrame(rows, "package_id long, package_name string, tour_name_en string, destination string, "
                                       "destination_en string, price_per_person decimal(10,2), duration_days int")


def test_region_and_category_golden(spark):
    pk = _packages(spark)
    kept = sorted(r.package_id for r in c.region_filter(pk).collect())
    assert kept == [1, 2]
    cats = {r.package_id: r.category for r in c.classify_packages(pk).collect()}
    # 'หาดใหญ่' contains the nature keyword 'หาด', so the first list wins.
    assert cats == {1: "city", 2: "nature", 5: "nature", 6: "city", 7: "other", 8: "nature", 9: "other"}


def test_search_terms_are_literal(spark):
    pk = _packages(spark)
    assert [r.package_id for r in c.package_search(pk, " 100%_ ").collect()] == [9]
    assert c.package_search(pk, "100%x").count() == 0
    assert c.package_search(pk, "   ").count() == pk.count()


def test_next_departure_ties_and_itinerary_days(spark):
    sc = spark.createDataFrame([(10, 1, date(2026, 5, 3), 20), (11, 1, date(2026, 5, 3), 30),
                                (12, 1, date(2026, 4, 30), 5), (13, 2, date(2026, 4, 1), 5)],
                               "schedule_id long, package_id long, departure_date date, total_seats int")
    got = [(r.package_id, r.schedule_id) for r in c.next_departure(sc, date(2026, 5, 1)).collect()]
    assert got == [(1, 10)]
    pk = spark.createDataFrame([(1, None, None), (2, 0, ""), (3, -1, "x"), (4, 9, "y"), (5, 3, None)],
                               "package_id long, duration_days int, image_url string")
    days = {}
    for r in c.package_itineraries(pk).collect():
        days.setdefault(r.package_id, []).append(r.day_no)
    assert {k: len(v) for k, v in days.items()} == {1: 1, 2: 1, 3: 1, 4: 5, 5: 3}


def test_gallery_puts_own_image_first(spark):
    pk = spark.createDataFrame([(1, "/own.jpg"), (2, ""), (3, None)], "package_id long, image_url string")
    got = {r.package_id: r.gallery for r in c.package_gallery(pk, ["/s1.jpg", "/s2.jpg"]).collect()}
    assert got == {1: ["/own.jpg", "/s1.jpg", "/s2.jpg"], 2: ["/s1.jpg", "/s2.jpg"], 3: ["/s1.jpg", "/s2.jpg"]}
