"""Ticket jobs against reference SQL, plus hand-built golden cases."""

from datetime import date
from decimal import Decimal

import pytest

from tests.conftest import assert_same, duck_views, sf_dir
from tourspark.operators import tickets as tk
from tourspark.plans import tickets as jobs

CASES = [
    (jobs.price_bookings, tk.PRICE_BOOKINGS_SQL, None),
    (jobs.customer_tickets, tk.CUSTOMER_TICKETS_SQL, None),
    (jobs.booking_invoices, tk.BOOKING_INVOICES_SQL, None),
    (jobs.e_tickets, tk.E_TICKETS_SQL, None),
    (jobs.format_tickets, tk.FORMAT_TICKETS_SQL, None),
    (jobs.payment_requests, tk.PAYMENT_REQUESTS_SQL, None),
    (jobs.confirmation_outbox, tk.CONFIRMATION_OUTBOX_SQL,
     ["booking_id", "recipient", "subject", "ticket_url", "verify_url", "attachment", "total_text"]),
    (jobs.booking_search, tk.BOOKING_SEARCH_SQL, None),
    (jobs.ticket_issuance, tk.TICKET_ISSUANCE_SQL, None),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,cols", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_reference_sql(spark, sf, job, sql, cols):
    folder = sf_dir(sf)
    assert_same(job(spark, folder), duck_views(folder), sql, cols)


def _tiny(spark):
    bookings = spark.createDataFrame(
        [(1, 1, 1, 2, 1, "Confirmed"), (2, 2, 1, 4, 0, "Cancelled "), (3, 1, 2, 1, 0, "pending"),
         (1234567, 3, 2, 1, 1, "PayLater")],
        "booking_id long, customer_id long, schedule_id long, num_adults int, num_children int, status string")
    schedules = spark.createDataFrame([(1, 1, date(2026, 4, 5), date(2026, 4, 5), 20, None),
                                       (2, 2, date(2026, 4, 19), date(2026, 4, 20), 20, 1)],
                                      "schedule_id long, package_id long, departure_date date, return_date date, "
                                      "total_seats int, guide_id long")
    packages = spark.createDataFrame(
        [(1, "สงขลา", None, "สงขลา", None, Decimal("1200.00"), 1), (2, "x", "", "y", "", Decimal("10.03"), 2)],
        "package_id long, package_name string, tour_name_en string, destination string, destination_en string, "
        "price_per_person decimal(10,2), duration_days int")
    customers = spark.createDataFrame([(1, "kari  tan", "A@X.com ", None), (2, "b", "b@x", "1"), (3, "Ann", "c", "")],
                                      "customer_id long, full_name string, email string, phone string")
    guides = spark.createDataFrame([(1, "  ")], "guide_id long, full_name string")
    return bookings, customers, schedules, packages, guides


def test_golden_prices_and_text(spark):
    b, c, s, p, g = _tiny(spark)
    prices = {r.booking_id: r for r in tk.price_bookings(b, s, p).collect()}
    assert prices[1].total == Decimal("3000.00")
    # One adult and one child at 10.03: 15.045 exact, 15.05 on the ticket.
    assert prices[1234567].child_total == Decimal("5.015")
    assert prices[1234567].total == Decimal("15.05")
    fmt = {r.booking_id: r for r in tk.format_tickets(b, c, s, p).collect()}
    assert fmt[1].ticket_code == "TC-000001" and fmt[1234567].ticket_code == "TC-1234567"
    assert fmt[1].price_text == "1,200" and fmt[3].price_text == "10"
    assert fmt[1].party == "2 Adults + 1 Child" and fmt[3].party == "1 Adult"
    assert fmt[2].stamp == "VOID" and fmt[3].stamp == "UNPAID" and fmt[1].stamp == "PAID"
    assert fmt[1].weekday == "Sunday" and fmt[1].initials == "KA"
    assert fmt[1].departure_text == "05 Apr 2026" and fmt[1].duration_text == "1 Day"
    assert fmt[3].duration_text == "2 Days" and fmt[3].status_label == "pending"
    assert fmt[1].status_label == "Confirmed" and fmt[1234567].status_label == "Pay Later"
    assert fmt[1].child_price_text == "600"


def test_tickets_for_given_customers(spark):
    b, c, s, p, g = _tiny(spark)
    ids = spark.createDataFrame([(1,), (42,)], "customer_id long")
    got = [(r.customer_id, r.booking_id, r.position) for r in
           tk.customer_tickets(b, c, s, p, g, ids).orderBy("position").collect()]
    assert got == [(1, 3, 1), (1, 1, 2)]


def test_guide_blank_is_tba_and_extras_override(spark):
    b, c, s, p, g = _tiny(spark)
    extras = spark.createDataFrame([(3, "sunset", "Hotel A", "Somchai"), (1, "weird", "", None)],
                                   "booking_id long, time_slot string, accommodation string, guide_name string")
    got = {r.booking_id: r for r in tk.e_tickets(b, c, s, p, g, extras).collect()}
    assert (got[3].guide, got[3].accommodation, got[3].time_slot) == ("Somchai", "Hotel A", "04:00 PM")
    assert (got[1].guide, got[1].accommodation, got[1].time_slot) == ("TBA", "Day Trip", "09:00 AM")
    assert got[1234567].guide == "TBA" and got[1234567].accommodation == "Included"


def test_search_ignores_spaces_on_both_sides(spark):
    b, c, s, p, g = _tiny(spark)
    assert sorted(r.booking_id for r in tk.booking_search(b, c, s, p, " Ka Ri ").collect()) == [1, 3]
    assert [r.booking_id for r in tk.booking_search(b, c, s, p, "tc-1234567").collect()] == [1234567]


def test_scan_results(spark):
    b, c, s, p, g = _tiny(spark)
    scans = spark.createDataFrame([(1,), (1,), (3,), (404,)], "booking_id long")
    got = {r.booking_id: (r.result, r.party, r.total) for r in tk.verify_ticket_scans(scans, b, s, p).collect()}
    assert got == {1: ("confirmed", 3, Decimal("3000.00")), 3: ("unconfirmed", 1, Decimal("10.03")),
                   404: ("not_found", None, None)}
