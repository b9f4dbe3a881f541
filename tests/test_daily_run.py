"""The booking day against a model that handles one row at a time, and runs that were stopped and finished."""

import glob
import os
import shutil
import tempfile
import uuid

import pytest

from tests.conftest import rows_of_spark, sf_dir
from tests.test_guest_checkout import _rows, _strip, model as checkout_model
from tests.test_intake import admission_model
from tourspark.plans import NOW
from tourspark.plans import intake as jobs
from tourspark.session import KEY_TASK_BYTES, shared_dir
from tourspark.sources.tables import ResumableSnapshot, Tables, read_snapshot

def _folder(spark):
    return f"{shared_dir(spark)}/day-test-{uuid.uuid4().hex}/snapshot-1"


def before_commands(t):
    """Bookings after sign-ups, guest forms and member requests, as {id: (source, customer, schedule, adults, children)},
    each stage handled row by row on what the one before left."""
    customers, schedules, bookings = _rows(t.customers), _rows(t.schedules), _rows(t.bookings)
    out = {b["booking_id"]: ("existing", b["customer_id"], b["schedule_id"], b["num_adults"], b["num_children"])
           for b in bookings}
    held = {_strip(c["email"] or "").lower() for c in customers}
    top = max(c["customer_id"] for c in customers)
    for r in sorted(_rows(t.registrations), key=lambda r: r["seq"]):
        email = _strip(r["email"]).lower()
        if email not in held:
            held.add(email)
            top += 1
            customers.append({"customer_id": top, "email": email})
    forms = {f["seq"]: f for f in _rows(t.guest_requests)}
    next_id = max(out)
    for seq, (outcome, _, customer, schedule, adults, children) in sorted(
            checkout_model(list(forms.values()), _rows(t.packages), schedules, customers).items()):
        if outcome == "accepted":
            next_id += 1
            out[next_id] = ("guest", customer, schedule, adults, children)
            bookings.append({"schedule_id": schedule, "num_adults": adults, "num_children": children, "status": "Pending"})
            if customer not in {c["customer_id"] for c in customers[-1:]}:
                customers.append({"customer_id": customer, "email": None})
            if schedule > max(s["schedule_id"] for s in schedules):
                schedules.append({"schedule_id": schedule, "total_seats": 40})
    requests = {r["seq"]: r for r in _rows(t.booking_requests)}
    for seq, (outcome, _) in sorted(admission_model(list(requests.values()), bookings, schedules, customers).items()):
        if outcome == "accepted":
            next_id += 1
            r = requests[seq]
            out[next_id] = ("member", r["customer_id"], r["schedule_id"], r["num_adults"], r["num_children"] or 0)
    return out


def test_changes_are_put_together_from_written_rows_in_small_tasks(spark, monkeypatch):
    source, sizes, written, write = sf_dir("sf0.001"), set(), {}, ResumableSnapshot.write
    task_size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

    def watched(snap, **tables):
        sizes.add(spark.conf.get(task_size))
        written.update(tables)
        write(snap, **tables)

    monkeypatch.setattr(ResumableSnapshot, "write", watched)
    before = spark.conf.get(task_size)
    jobs.daily_booking_run(spark, source)
    assert not [f for f in written["payments"].rows.inputFiles() if source in f]
    assert sizes == {str(KEY_TASK_BYTES)} and spark.conf.get(task_size) == before


@pytest.mark.parametrize("job,finished", [
    (jobs.guest_checkout_bookings, ["_guest_customers", "_guest_schedules"]),
    (jobs.guest_checkout_bookings, ["_guest_customers", "_guest_schedules", "_guest_bookings", "customers", "payments"]),
    (jobs.member_booking_intake, ["_decisions"]),
    (jobs.member_booking_intake, ["_decisions", "_accepted", "bookings"]),
    (jobs.daily_booking_run, ["registration_outcomes", "_guest_customers", "_guest_schedules", "_guest_bookings"]),
    (jobs.daily_booking_run, ["registration_outcomes", "_guest_customers", "_guest_schedules", "_guest_bookings",
                              "_customers_after_guests", "_payments_after_guests"]),
], ids=lambda v: v.__name__ if callable(v) else str(len(v)))
def test_a_stopped_run_is_finished_as_if_it_never_stopped(spark, job, finished):
    source = sf_dir("sf0.001")
    whole, stopped = (tempfile.mkdtemp(prefix="day-", dir="/tmp") for _ in range(2))
    want = rows_of_spark(job(spark, source, folder=whole))
    for name in finished:
        # The table or its changes, and the note on what these build on.
        for part in [*glob.glob(f"{whole}/{name}.*"), *glob.glob(f"{whole}/_{name}.layer")]:
            (shutil.copytree if os.path.isdir(part) else shutil.copy)(part, part.replace(whole, stopped))
    # A made-up leftover of a write that was stopped while it committed: some rows, but no success marker.
    partial = next(n for n in ("_guest_bookings", "_accepted", "booking_extras", "audit_logs.changes")
                   if n not in str(finished) and os.path.exists(f"{whole}/{n}.parquet"))
    shutil.copytree(f"{whole}/{partial}.parquet", f"{stopped}/{partial}.parquet", ignore=shutil.ignore_patterns("*_SUCCESS*"))
    for _ in range(2):  # a further restart changes nothing
        assert rows_of_spark(job(spark, source, folder=stopped)) == want
    for name in {n.split(".")[0] for n in os.listdir(whole) if n.endswith(".parquet")}:
        assert rows_of_spark(read_snapshot(spark, stopped, name)) == rows_of_spark(read_snapshot(spark, whole, name)), name
