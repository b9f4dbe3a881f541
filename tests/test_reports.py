"""Report jobs against their reference SQL, evaluated by DuckDB over the same files."""

import pytest

from tests.conftest import assert_same, duck_views, sf_dir
from tourspark.operators import reports as r
from tourspark.plans import reports as jobs

CASES = [
    (jobs.seats_booked, r.SEATS_BOOKED_SQL),
    (jobs.booking_summary, r.BOOKING_SUMMARY_SQL),
    (jobs.package_revenue, r.PACKAGE_REVENUE_SQL),
    (jobs.dashboard_kpis_admin, r.DASHBOARD_KPIS_ADMIN_SQL),
    (jobs.dashboard_kpis_sales, r.DASHBOARD_KPIS_SALES_SQL),
    (jobs.schedule_availability, r.SCHEDULE_AVAILABILITY_SQL),
    (jobs.booking_details, r.BOOKING_DETAILS_SQL),
    (jobs.pending_approvals, r.PENDING_APPROVALS_SQL),
    (jobs.recent_bookings, r.RECENT_BOOKINGS_SQL),
    (jobs.upcoming_schedules, r.UPCOMING_SCHEDULES_SQL),
    (jobs.overbooked_schedules, r.OVERBOOKED_SCHEDULES_SQL),
    (jobs.booking_options, r.BOOKING_OPTIONS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, job, sql):
    folder = sf_dir(sf)
    assert_same(job(spark, folder), duck_views(folder), sql)


def test_revenue_check_figure(spark):
    """Per-package truncated revenue summed equals the admin KPI figure."""
    folder = sf_dir("sf0.01")
    kpi = jobs.dashboard_kpis_admin(spark, folder).collect()[0]
    rev = jobs.package_revenue(spark, folder).collect()
    assert kpi.revenue == sum(int(x.revenue) for x in rev)


def test_availability_variants(spark):
    from tourspark.sources.tables import Tables
    t = Tables(spark, sf_dir("odd"))
    rows = {}
    for v in r.AVAILABILITY_VARIANTS:
        rows[v] = {x.schedule_id: x for x in r.schedule_availability(t.schedules, t.packages, t.guides, t.bookings, v).collect()}
    assert rows["bilingual"].keys() == rows["base"].keys() == rows["image"].keys()
    for sid, b in rows["bilingual"].items():
        assert rows["base"][sid].available == b.available == rows["image"][sid].available
        assert rows["image"][sid].image_url is not None
        assert rows["base"][sid].tour_name == b.tour_name_en
        if b.guide_name == "-":
            assert rows["image"][sid].guide_name == "TBA"
    with pytest.raises(ValueError):
        r.schedule_availability(t.schedules, t.packages, t.guides, t.bookings, "other")
