"""Property tests: the ordered folds equal their sequential models on random inputs, for any chunking;
bucketed positions equal one global window."""

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tests.test_intake import admission_model
from tourspark.operators import intake as ik
from tourspark.operators import ranking as rk
from tourspark.sources.tables import Tables

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

requests = st.lists(st.tuples(st.integers(1, 4), st.integers(-2, 9), st.sampled_from([None, 0, 1, 2]),
                              st.sampled_from([1, 2, 99])), min_size=1, max_size=25)


@SETTINGS
@given(requests, st.lists(st.integers(0, 12), min_size=3, max_size=3), st.sampled_from([1, 3, 1 << 20]))
def test_admission_equals_sequential_model(spark, reqs, seats, width):
    req_rows = [{"seq": i * 2 + 1, "schedule_id": s, "num_adults": a, "num_children": c, "customer_id": cu}
                for i, (s, a, c, cu) in enumerate(reqs)]
    sched_rows = [{"schedule_id": i + 1, "total_seats": n} for i, n in enumerate(seats)]
    book_rows = [{"booking_id": 1, "schedule_id": 1, "num_adults": 2, "num_children": 1, "status": "Pending"},
                 {"booking_id": 2, "schedule_id": 2, "num_adults": 5, "num_children": 0, "status": "Cancelled "}]
    cust_rows = [{"customer_id": 1}, {"customer_id": 2}]
    req = spark.createDataFrame(pd.DataFrame(req_rows).astype({"num_children": "Int32"}),
                                "seq long, schedule_id long, num_adults int, num_children int, customer_id long")
    sched = spark.createDataFrame(sched_rows, "schedule_id long, total_seats int")
    book = spark.createDataFrame(book_rows, "booking_id long, schedule_id long, num_adults int, num_children int, "
                                            "status string")
    cust = spark.createDataFrame(cust_rows, "customer_id long")
    got = {r.seq: (r.outcome, r.free_before) for r in ik.admit_bookings(req, book, sched, cust, width=width).collect()}
    assert got == admission_model(req_rows, book_rows, sched_rows, cust_rows)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("partitions", [3, 64])
def test_balanced_position_equals_one_window(spark, sf, partitions):
    logs = Tables(spark, sf_dir(sf)).audit_logs.select("log_id", "log_date")
    want = {r.log_id: r.p for r in logs.select("log_id", F.row_number().over(
        Window.orderBy(F.col("log_date").desc(), F.col("log_id").desc())).alias("p")).collect()}
    got = {r.log_id: r.position for r in
           rk.balanced_position(logs, ["log_date", "log_id"], descending=True, partitions=partitions).collect()}
    assert got == want


@pytest.mark.parametrize("descending", [False, True])
def test_balanced_position_places_null_keys(spark, descending):
    rows = [(i, None if i % 7 == 0 else f"n{i % 13:02d}") for i in range(1, 300)]
    df = spark.createDataFrame(rows, "id long, name string")
    name = F.col("name").desc_nulls_last() if descending else F.col("name").asc_nulls_first()
    ident = F.col("id").desc() if descending else F.col("id").asc()
    want = {r.id: r.p for r in df.select("id", F.row_number().over(Window.orderBy(name, ident)).alias("p")).collect()}
    got = {r.id: r.position for r in rk.balanced_position(df, ["name", "id"], descending=descending,
                                                            partitions=8).collect()}
    assert got == want
