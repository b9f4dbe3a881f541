"""Ticket, invoice and message jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tourspark.operators import tickets as tk
from tourspark.plans import AS_OF
from tourspark.session import run_dir
from tourspark.sources.tables import Tables, read_snapshot, write_snapshot

# Payee account of the payment QR codes and the public site of the ticket links.
PAYEE = "0000000000"
SITE_URL = "https://tours.example"
BRAND = "TourCo"
# The dashboard search box's example query.
EXAMPLE_BOOKING_QUERY = " Ka Ri "


def price_bookings(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return tk.price_bookings(t.bookings, t.schedules, t.packages)


def customer_tickets(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return tk.customer_tickets(t.bookings, t.customers, t.schedules, t.packages, t.guides)


def booking_invoices(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return tk.booking_invoices(t.commands, t.bookings, t.customers, t.schedules, t.packages)


def e_tickets(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return tk.e_tickets(t.bookings, t.customers, t.schedules, t.packages, t.guides)


def verify_ticket_scans(spark: SparkSession, source: str, scans: DataFrame) -> DataFrame:
    """Check scanned ticket ids (``scans`` has a booking_id column)."""
    t = Tables(spark, source)
    return tk.verify_ticket_scans(scans, t.bookings, t.schedules, t.packages)


def format_tickets(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return tk.format_tickets(t.bookings, t.customers, t.schedules, t.packages).select(
        "booking_id", "ticket_code", "price_text", "weekday", "initials", "party", "stamp")


def payment_requests(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return tk.payment_requests(t.bookings, t.schedules, t.packages, PAYEE)


def confirmation_outbox(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return tk.confirmation_outbox(t.bookings, t.customers, t.schedules, t.packages, SITE_URL, BRAND)


def booking_search(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return tk.booking_search(t.bookings, t.customers, t.schedules, t.packages, EXAMPLE_BOOKING_QUERY)


def ticket_issuance(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write the ticket table of every Approved or Confirmed booking as a new snapshot and return it."""
    t = Tables(spark, source)
    table = tk.ticket_table(t.bookings, t.customers, t.schedules, t.packages, t.guides)
    folder = write_snapshot(table, target or run_dir(spark, "ticket_issuance"), "tickets")
    return read_snapshot(spark, folder, "tickets")


def tickets_with_choices(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Every booking's ticket with the guest's stored choices; the Approved and Confirmed ones are also
    written as the printable ticket table."""
    t = Tables(spark, source)
    target = target or run_dir(spark, "tickets_with_choices")
    found = tk.tickets_with_choices(t.bookings, t.booking_extras, t.customers, t.schedules, t.packages, t.guides)
    folder = write_snapshot(found, target, "e_tickets")
    written = read_snapshot(spark, folder, "e_tickets")
    write_snapshot(written.where("is_confirmed"), target, "tickets", folder.rsplit("snapshot-", 1)[1])
    return written


def departure_manifests(spark: SparkSession, source: str) -> DataFrame:
    """Passenger lists of the coming departures, for their guides."""
    t = Tables(spark, source)
    return tk.departure_manifests(t.schedules, t.bookings, t.customers, t.packages, t.guides, t.booking_extras, AS_OF)


def payment_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Money received against what each booking costs: unpaid tickets and refunds owed."""
    t = Tables(spark, source)
    return tk.payment_reconciliation(t.bookings, t.payments, t.schedules, t.packages)
