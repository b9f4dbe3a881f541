"""Lifecycle replay against a one-command-at-a-time Python model, and chunking invariance."""

import glob

import pandas as pd
import pytest

from tests.conftest import sf_dir
from tourspark.sources.tables import Tables

STATUSES = ["Pending", "PendingReview", "Approved", "Confirmed", "Cancelled", "PayLater"]


def canon(s):
    for x in STATUSES:
        if s is not None and s.rstrip(" ").lower() == x.lower():
            return x
    return s


def _pandas(df):
    return df.toPandas().astype(object).where(lambda x: x.notna(), None)


def test_reload_keeps_schedules_that_bookings_use(spark):
    from tourspark.plans.maintenance import replace_by_key
    from tourspark.sources.tables import Tables

    source = sf_dir("sf0.01")
    after = replace_by_key(spark, source)
    assert Tables(spark, source).bookings.join(after, "schedule_id", "left_anti").count() == 0
    assert after.where("replaced AND in_use").count() == 0 and after.where("in_use").count() > 0
