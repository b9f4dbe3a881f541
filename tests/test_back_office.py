"""Back-office jobs: access requests, tickets with stored choices, manifests, reconciliation, rebuilt keys and edits."""

from collections import Counter
from datetime import datetime

import pytest

from tests.conftest import canon, rows_of_spark, sf_dir
from tourspark.operators import tickets
from tourspark.plans import NOW, maintenance
from tourspark.sources.schemas import BOOKING_STATUSES, DOMAIN_TABLES
from tourspark.sources.tables import Tables


def test_rebuilt_tables_hold_together(spark, tmp_path):
    """The written tables have gapless keys, and every reference leads to the row it led to before."""
    report = maintenance.rebuild_with_new_keys(spark, sf_dir("sf0.001"), target=str(tmp_path))
    folder = str(next(tmp_path.glob("snapshot-*")))
    new, old = Tables(spark, folder), Tables(spark, sf_dir("sf0.001"))
    loaded = {(r.table_name, r.source_id): r.new_id for r in report.collect() if r.new_id is not None}
    for name in DOMAIN_TABLES:
        ids = sorted(r[0] for r in new[name].select(new[name].columns[0]).collect())
        assert ids == list(range(1, len(ids) + 1)) and len(ids) == sum(1 for t, _ in loaded if t == name)
    booked = {r.booking_id: r for r in new.bookings.collect()}
    for r in old.bookings.collect():
        got = booked[loaded["bookings", r.booking_id]]
        assert (got.customer_id, got.schedule_id, got.status) == (
            loaded["customers", r.customer_id], loaded["schedules", r.schedule_id], r.status)


def _number(text, default):
    text = (text or "").strip()
    return default if not text else int(text) if text.lstrip("+-").isdigit() else None


def test_booking_edits_equal_one_at_a_time(spark, tmp_path):
    t = Tables(spark, sf_dir("sf0.01"))
    table = {r.booking_id: list(r)[1:] for r in t.bookings.collect()}
    customers, schedules = ({r[0] for r in df.collect()} for df in (t.customers.select("customer_id"),
                                                                    t.schedules.select("schedule_id")))
    paid = {r.booking_id for r in t.payments.collect()}
    names = {s.lower(): s for s in BOOKING_STATUSES}
    next_id, done = max(table) + 1, Counter()
    for e in sorted(t.admin_changes.collect(), key=lambda r: r.seq):
        if e.operation == "delete":
            if e.booking_id in table and e.booking_id not in paid:
                del table[e.booking_id]
                done["DELETE"] += 1
            continue
        adults, children = _number(e.num_adults, 1), _number(e.num_children, 0)
        status = names.get((e.status or "").strip().lower() or "pending")
        if None in (adults, children, status) or e.customer_id not in customers or e.schedule_id not in schedules:
            continue
        if e.operation == "insert":
            table[next_id] = [e.customer_id, e.schedule_id, adults, children, NOW, status]
            next_id += 1
        elif e.booking_id in table:
            table[e.booking_id] = [e.customer_id, e.schedule_id, adults, children, table[e.booking_id][4], status]
        else:
            continue
        done[e.operation.upper()] += 1
    assert len(done) == 3
    got = maintenance.booking_edit_replay(spark, sf_dir("sf0.01"), target=str(tmp_path))
    assert rows_of_spark(got) == sorted((tuple(canon(v) for v in (k, *row)) for k, row in table.items()), key=repr)
    written = Tables(spark, str(next(tmp_path.glob("snapshot-*"))))
    new_logs = written.audit_logs.join(t.audit_logs, "log_id", "left_anti").collect()
    assert Counter(r.action for r in new_logs) == done
