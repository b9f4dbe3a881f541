"""Intake jobs: admission against a sequential model, chunking invariance, resume, and reference SQL."""

import random
import uuid

import pytest

from tests.conftest import assert_same, duck_views, sf_dir
from tourspark.operators import intake as ik
from tourspark.plans import intake as jobs
from tourspark.session import shared_dir
from tourspark.sources.tables import Tables


def admission_model(requests, bookings, schedules, customers):
    """Requests handled one at a time in seq order (independent of the Spark job)."""
    booked = {}
    for b in bookings:
        if (b["status"] or "").rstrip(" ").lower() != "cancelled":
            booked[b["schedule_id"]] = booked.get(b["schedule_id"], 0) + b["num_adults"] + b["num_children"]
    free = {s["schedule_id"]: s["total_seats"] - booked.get(s["schedule_id"], 0) for s in schedules}
    known = {c["customer_id"] for c in customers}
    out = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        party = r["num_adults"] + (r["num_children"] or 0)
        sid = r["schedule_id"]
        if sid not in free:
            out[r["seq"]] = ("unknown_schedule", None)
        elif party > free[sid]:
            out[r["seq"]] = ("no_seats", free[sid])
        elif r["customer_id"] not in known:
            out[r["seq"]] = ("unknown_customer", free[sid])
        else:
            out[r["seq"]] = ("accepted", free[sid])
            free[sid] -= party
    return out


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("width", [1 << 20, 5])
def test_admission_matches_model(spark, sf, width):
    t = Tables(spark, sf_dir(sf))
    got = {r.seq: (r.outcome, r.free_before) for r in
           ik.admit_bookings(t.booking_requests, t.bookings, t.schedules, t.customers, width=width).collect()}
    want = admission_model(_rows(t.booking_requests), _rows(t.bookings), _rows(t.schedules), _rows(t.customers))
    assert got == want


def test_rejections_use_no_seats(spark):
    """Ten free seats, parties 6, 5, 4, 1: accepted, no_seats, accepted, no_seats."""
    sched = spark.createDataFrame([(1, 10)], "schedule_id long, total_seats int")
    book = spark.createDataFrame([], "booking_id long, schedule_id long, num_adults int, num_children int, status string")
    cust = spark.createDataFrame([(7,)], "customer_id long")
    req = spark.createDataFrame([(1, 7, 1, 6, None), (2, 7, 1, 5, 0), (3, 7, 1, 3, 1), (4, 7, 1, 1, 0),
                                 (5, 8, 1, 0, 0), (6, 7, 1, -2, None), (7, 7, 1, 2, 0), (8, 7, 2, 1, 0)],
                                "seq long, customer_id long, schedule_id long, num_adults int, num_children int")
    got = [(r.seq, r.outcome, r.free_before) for r in ik.admit_bookings(req, book, sched, cust).orderBy("seq").collect()]
    assert got == [(1, "accepted", 10), (2, "no_seats", 4), (3, "accepted", 4), (4, "no_seats", 0),
                   (5, "unknown_customer", 0), (6, "accepted", 0), (7, "accepted", 2), (8, "unknown_schedule", None)]


def test_member_intake_resumes_without_readmitting(spark):
    folder = sf_dir("sf0.001")
    target = f"{shared_dir(spark)}/intake-test-{uuid.uuid4().hex}"
    whole = {r.seq: (r.outcome, r.booking_id) for r in jobs.member_booking_intake(spark, folder, target=target).collect()}
    t = Tables(spark, folder)
    cut = sorted(whole)[len(whole) // 2]
    first = Tables(spark, folder, booking_requests=t.booking_requests.where(f"seq <= {cut}"))

    from tourspark.plans import intake as plans
    original = plans.Tables
    try:
        plans.Tables = lambda s, src: first
        jobs.member_booking_intake(spark, folder, target=target + "-a")
    finally:
        plans.Tables = original
    import glob
    snap = glob.glob(target.replace("file:", "") + "-a/snapshot-*")[0]
    resumed = {r.seq: (r.outcome, r.booking_id) for r in
               jobs.member_booking_intake(spark, folder, target=target + "-b", resume_from=snap).collect()}
    assert resumed == whole
    accepted_ids = sorted(v[1] for v in whole.values() if v[0] == "accepted")
    assert accepted_ids == list(range(accepted_ids[0], accepted_ids[0] + len(accepted_ids)))


CASES = [
    (jobs.admit_bookings, ik.ADMIT_BOOKINGS_SQL),
    (jobs.assign_ids, ik.ASSIGN_IDS_SQL),
    (jobs.open_payments, ik.OPEN_PAYMENTS_SQL),
    (jobs.customer_registration_intake, ik.CUSTOMER_REGISTRATION_INTAKE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_reference_sql(spark, sf, job, sql):
    folder = sf_dir(sf)
    assert_same(job(spark, folder), duck_views(folder), sql)


def test_admission_runs_without_python_steps(spark):
    t = Tables(spark, sf_dir("sf0.001"))
    admitted = ik.admit_bookings(t.booking_requests, t.bookings, t.schedules, t.customers)
    plan = admitted._jdf.queryExecution().executedPlan().toString()
    assert "InPandas" not in plan and "ArrowEvalPython" not in plan


def test_a_very_large_stock_is_no_more_work(spark):
    sched = spark.createDataFrame([(1, 10 ** 9)], "schedule_id long, total_seats int")
    book = spark.createDataFrame([], "booking_id long, schedule_id long, num_adults int, num_children int, status string")
    cust = spark.createDataFrame([(7,)], "customer_id long")
    parties = [3, -900, 50, 4, 70, 2, -5, 6, 1]
    req = spark.createDataFrame([(i, 7, 1, p, 0) for i, p in enumerate(parties)],
                                "seq long, customer_id long, schedule_id long, num_adults int, num_children int")
    want = [("accepted", 10 ** 9 - sum(parties[:i])) for i in range(len(parties))]
    for width in (1 << 20, 2):
        admitted = ik.admit_bookings(req, book, sched, cust, width=width)
        assert [(r.outcome, r.free_before) for r in admitted.orderBy("seq").collect()] == want
