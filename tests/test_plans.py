"""Plan shape: no row-at-a-time Python, no cartesian products, filters and columns pushed to the scans."""

import pytest

from tests.conftest import sf_dir
from tourspark.plans import catalog, reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(reports.upcoming_schedules(spark, sf_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(departure_date), GreaterThanOrEqual(departure_date,2026-05-01)" in plan
    plan = _plan(reports.package_revenue(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<schedule_id:bigint,num_adults:int,num_children:int,status:string>" in plan


def test_revenue_aggregates_bookings_before_joining(spark):
    df = reports.package_revenue(spark, sf_dir("sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # The bookings relation is first aggregated per schedule, then joined.
    first_join = plan.find("Join")
    first_agg_over_bookings = plan.rfind("Aggregate [schedule_id")
    assert first_agg_over_bookings > first_join > -1
