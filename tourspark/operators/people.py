"""Customer accounts that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourspark.functions.columns import norm_email
from tourspark.operators.graph import connected


def contact_details(accounts: DataFrame) -> DataFrame:
    """Comparable details, one row each: (customer_id, kind, value).

    Emails ignore case and padding; document numbers also ignore white space, hyphens and a leading ``ID:``
    or ``PP:``. Values without a letter or digit say nothing about a person and are left out.
    """
    passport = F.regexp_replace(F.regexp_replace(F.lower("passport"), r"[\s-]", ""), "^(id|pp):", "")
    detail = lambda kind, value: F.struct(F.lit(kind).alias("kind"), value.alias("value"))
    return accounts.select("customer_id", F.inline(F.array(detail("email", norm_email("email")), detail("passport", passport)))).where(
        F.col("value").rlike(r"[\p{L}\p{N}]"))


def same_person(customers: DataFrame, given: DataFrame) -> DataFrame:
    """The lowest customer_id of each customer's person: (customer_id, person_id), one row per customer.

    Accounts that share an email or document number are one person, however long the chain. ``given`` holds
    details that customers gave elsewhere (customer_id, email, passport); those of unknown customers are ignored.
    """
    known = given.join(customers.select("customer_id"), "customer_id", "left_semi")
    columns = ["customer_id", "email", "passport"]
    details = contact_details(customers.select(*columns).unionByName(known.select(*columns))).distinct()
    # Every account is tied to the lowest one with the same detail, never to all the others.
    lowest = details.groupBy("kind", "value").agg(F.min("customer_id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = details.join(lowest, ["kind", "value"]).select(F.col("customer_id").alias("a"), "b")
    return customers.select("customer_id").join(connected(links).withColumnRenamed("node", "customer_id"), "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("person_id"))


def person_accounts(persons: DataFrame, bookings: DataFrame) -> DataFrame:
    """Every customer with the number of accounts and bookings of their person."""
    booked = bookings.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    totals = persons.join(booked, "customer_id", "left").groupBy("person_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.coalesce(F.sum("n"), F.lit(0).cast("long")).alias("bookings"))
    return persons.join(totals, "person_id").select("customer_id", "person_id", "accounts", "bookings")
