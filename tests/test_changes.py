"""Jobs over the change feed of bookings against reference SQL."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, duck_views, rows_of_spark, sf_dir
from tourspark.plans import changes as jobs
from tourspark.sources.tables import read_table


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_merged_bookings_match_reference_sql(spark, sf, tmp_path):
    folder = sf_dir(sf)
    merged = jobs.booking_change_merge(spark, folder, target=str(tmp_path))
    assert_same(merged, duck_views(folder), jobs.BOOKING_CHANGE_MERGE_SQL)
    latest = str(max(tmp_path.glob("snapshot-*")))
    again = jobs.merge_changes(spark, latest, read_table(spark, folder, "booking_changes"), str(tmp_path / "again"))
    assert rows_of_spark(read_table(spark, max(again.values()), "bookings")) == rows_of_spark(read_table(spark, latest, "bookings"))


def test_changes_of_later_runs_build_on_earlier_ones(spark, tmp_path):
    folder = sf_dir("sf0.001")
    feed = read_table(spark, folder, "booking_changes")
    whole = jobs.merge_changes(spark, folder, feed, str(tmp_path / "whole"))
    source, middle = folder, sorted(whole)[37]
    for i, part in enumerate((feed.where(F.to_date("ts") <= middle), feed.where(F.to_date("ts") > middle))):
        commits = jobs.merge_changes(spark, source, part, str(tmp_path / str(i)))
        source = commits[max(commits)]
        assert rows_of_spark(read_table(spark, source, "bookings")) == rows_of_spark(
            read_table(spark, whole[max(commits)], "bookings"))
    one = read_table(spark, source, "bookings").where("booking_id = 7")
    assert "EqualTo(booking_id,7)" in one._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_violation_changes_match_reference_sql(spark, sf):
    folder = sf_dir(sf)
    assert_same(jobs.violation_changes(spark, folder), duck_views(folder), jobs.VIOLATION_CHANGES_SQL)
