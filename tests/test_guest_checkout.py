"""Guest checkout, customer upsert and schedule resolution against a form-at-a-time Python model."""

import re
import uuid
from datetime import date, timedelta

import pytest

from tests.conftest import sf_dir
from tourspark.plans import intake as jobs
from tourspark.session import shared_dir
from tourspark.sources.tables import Tables


def _strip(s):
    return re.sub(r"^\s+|\s+$", "", s) if s is not None else None


def _date(s):
    s = _strip(s or "")
    if not re.fullmatch(r"\d{4}-\d{1,2}-\d{1,2}", s):
        return None
    y, m, d = map(int, s.split("-"))
    try:
        return date(y, m, d)
    except ValueError:
        return None


def _int(s, default):
    s = _strip(s or "")
    return int(s) if re.fullmatch(r"[+-]?\d+", s) and abs(int(s)) < 2 ** 31 else default


def model(forms, packages, schedules, customers):
    pk = {p["package_id"]: p for p in packages}
    first_sched = {}
    for s in schedules:
        k = (s["package_id"], s["departure_date"])
        first_sched[k] = min(first_sched.get(k, s["schedule_id"]), s["schedule_id"])
    by_email = {}
    for c in customers:
        e = _strip(c["email"] or "").lower()
        by_email[e] = min(by_email.get(e, c["customer_id"]), c["customer_id"])
    out, accepted = {}, []
    for f in sorted(forms, key=lambda f: f["seq"]):
        travel = _date(f["travel_date"])
        reason = ("unknown_package" if f["package_id"] not in pk else
                  "missing_name" if not _strip(f["full_name"] or "") else
                  "missing_email" if not _strip(f["email"] or "") else
                  "bad_date" if travel is None else None)
        adults, children = _int(f["num_adults"], 1), _int(f["num_children"], 0)
        out[f["seq"]] = ["rejected" if reason else "accepted", reason, None, None, adults, children]
        if not reason:
            accepted.append((f, travel))
    next_c = max(c["customer_id"] for c in customers)
    new_pairs = dict.fromkeys((f["package_id"], t) for f, t in accepted if (f["package_id"], t) not in first_sched)
    next_s = max(s["schedule_id"] for s in schedules)
    for i, pair in enumerate(new_pairs, 1):
        first_sched[pair] = next_s + i
    for f, t in accepted:
        e = _strip(f["email"]).lower()
        if e not in by_email:
            next_c += 1
            by_email[e] = next_c
        out[f["seq"]][2] = by_email[e]
        out[f["seq"]][3] = first_sched[(f["package_id"], t)]
    return {k: tuple(v) for k, v in out.items()}


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_guest_checkout_matches_model(spark, sf):
    folder = sf_dir(sf)
    t = Tables(spark, folder)
    target = f"{shared_dir(spark)}/guest-test-{uuid.uuid4().hex}"
    got = {r.seq: (r.outcome, r.reason, r.customer_id, r.schedule_id, r.num_adults, r.num_children)
           for r in jobs.guest_checkout_intake(spark, folder, target=target).collect()}
    want = model(_rows(t.guest_requests), _rows(t.packages), _rows(t.schedules), _rows(t.customers))
    assert got == want


def test_new_schedules_follow_the_duration_rule(spark):
    folder = sf_dir("sf0.001")
    t = Tables(spark, folder)
    dur = {p["package_id"]: p["duration_days"] for p in _rows(t.packages)}
    rows = jobs.ensure_schedules(spark, folder).collect()
    assert rows
    for r in rows:
        if r.created:
            assert r.total_seats == 40
            assert r.return_date == r.departure_date + timedelta(days=max(0, (dur[r.package_id] or 1) - 1))


def test_upsert_overwrites_name_and_keeps_phone_when_blank(spark):
    customers = spark.createDataFrame([(1, "Old", " A@X.com", "081", "Lao")],
                                      "customer_id long, full_name string, email string, phone string, nationality string")
    # Made-up guest forms for the test.
    forms = spark.createDataFrame([(1, "a@x.com", "  New Name ", "", 1), (2, "b@y.com", "B", "099", 1),
                                   (3, "A@X.COM", "Newer", "   ", 1), (4, "b@y.com", "B2", "", 1)],
                                  "seq long, email_norm string, name string, phone_norm string, k int")
    from tourspark.operators.intake import upsert_customers
    from tourspark.plans import NOW
    forms = forms.selectExpr("seq", "lower(email_norm) AS email_norm", "trim(name) AS name", "trim(phone_norm) AS phone_norm")
    got = {r.customer_id: (r.full_name, r.email, r.phone, r.nationality) for r in upsert_customers(forms, customers, NOW).collect()}
    assert got == {1: ("Newer", " A@X.com", "081", "Lao"), 2: ("B2", "b@y.com", "099", "Thai")}


def test_guest_e_tickets_use_the_typed_extras(spark):
    folder = sf_dir("sf0.001")
    t = Tables(spark, folder)
    target = f"{shared_dir(spark)}/guest-tickets-{uuid.uuid4().hex}"
    got = jobs.guest_e_tickets(spark, folder, target=target).collect()
    forms = {f["seq"]: f for f in _rows(t.guest_requests)}
    accepted = [s for s, v in model(list(forms.values()), _rows(t.packages), _rows(t.schedules),
                                    _rows(t.customers)).items() if v[0] == "accepted"]
    assert len(got) == len(accepted)
    slots = {"09:00 AM", "01:00 PM", "04:00 PM"}
    assert all(r.time_slot in slots and r.guide and r.accommodation for r in got)
    typed = [forms[s] for s in accepted]
    assert sum(1 for r in got if r.time_slot == "04:00 PM") == sum(
        1 for f in typed if (f["time_slot"] or "").strip().lower() == "sunset")


def upsert_model(forms, customers):
    """Customers after applying every form with a non-blank email, one form at a time in seq order."""
    table = {c["customer_id"]: dict(c) for c in customers}
    by_email = {}
    for c in sorted(customers, key=lambda c: c["customer_id"]):
        by_email.setdefault(_strip(c["email"] or "").lower(), c["customer_id"])
    next_id = max(table)
    for f in sorted(forms, key=lambda f: f["seq"]):
        e = _strip(f["email"] or "").lower()
        if not e:
            continue
        name, phone = _strip(f["full_name"] or ""), _strip(f["phone"] or "")
        if e in by_email:
            row = table[by_email[e]]
            row["full_name"] = name
            if phone:
                row["phone"] = phone
        else:
            next_id += 1
            by_email[e] = next_id
            table[next_id] = {"customer_id": next_id, "full_name": name, "email": e, "phone": phone or None,
                              "nationality": "Thai"}
    return {k: (v["full_name"], v["email"], v["phone"], v["nationality"]) for k, v in table.items()}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_upsert_customers_matches_model(spark, sf):
    folder = sf_dir(sf)
    t = Tables(spark, folder)
    got = {r.customer_id: (r.full_name, r.email, r.phone, r.nationality)
           for r in jobs.upsert_customers(spark, folder).collect()}
    assert got == upsert_model(_rows(t.guest_requests), _rows(t.customers))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_ensure_schedules_matches_model(spark, sf):
    folder = sf_dir(sf)
    t = Tables(spark, folder)
    pk = {p["package_id"]: p for p in _rows(t.packages)}
    first = {}
    for s in _rows(t.schedules):
        k = (s["package_id"], s["departure_date"])
        if k not in first or s["schedule_id"] < first[k]["schedule_id"]:
            first[k] = s
    wanted = sorted({(f["package_id"], _date(f["travel_date"])) for f in _rows(t.guest_requests)
                     if f["package_id"] in pk and _date(f["travel_date"]) is not None})
    top = max(s["schedule_id"] for s in _rows(t.schedules))
    want, n = {}, 0
    for k in wanted:
        if k in first:
            s = first[k]
            want[k] = (s["schedule_id"], False, s["return_date"], s["total_seats"])
        else:
            n += 1
            days = max(0, (pk[k[0]]["duration_days"] if pk[k[0]]["duration_days"] is not None else 1) - 1)
            want[k] = (top + n, True, k[1] + timedelta(days=days), 40)
    got = {(r.package_id, r.departure_date): (r.schedule_id, r.created, r.return_date, r.total_seats)
           for r in jobs.ensure_schedules(spark, folder).collect()}
    assert got == want
