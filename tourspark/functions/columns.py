"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; nothing calls back into Python.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tourspark.sources.schemas import BOOKING_STATUSES, PAYMENT_STATUSES

__all__ = [
    "half", "fold_text", "canonical_status", "status_in", "is_cancelled", "strip_ws", "is_blank",
    "contains_ci", "contains_any_ci", "adult_total", "child_total", "party_total", "rounded_total",
    "ticket_number", "ticket_code", "english_name", "english_destination", "party_size",
    "baht_text", "lower_no_ws", "norm_email", "norm_command",
]



def half() -> Column:
    """A decimal one half, so that money stays decimal (a Python float would turn it into a double)."""
    return F.lit(Decimal("0.5"))


def fold_text(c) -> Column:
    """Lowercase with trailing spaces removed: the source system's comparison rule for codes."""
    return F.lower(F.rtrim(F.col(c) if isinstance(c, str) else c))


def canonical_status(c, allowed=BOOKING_STATUSES) -> Column:
    """The canonical spelling of a status compared ignoring case and trailing spaces, else NULL."""
    folded = fold_text(c)
    expr = None
    for s in allowed:
        expr = (F.when(folded == s.lower(), F.lit(s)) if expr is None
                else expr.when(folded == s.lower(), F.lit(s)))
    return expr


def status_in(c, *statuses: str) -> Column:
    """True when the status equals one of ``statuses`` ignoring case and trailing spaces."""
    return fold_text(c).isin([s.lower() for s in statuses])


def is_cancelled(c="status") -> Column:
    return status_in(c, "Cancelled")


def strip_ws(c) -> Column:
    """Remove surrounding white space of any kind (``trim`` alone leaves tabs and newlines)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def is_blank(c) -> Column:
    """NULL or only white space."""
    return F.coalesce(strip_ws(c) == "", F.lit(True))


def norm_email(c) -> Column:
    return F.lower(strip_ws(c))


def norm_command(c="command") -> Column:
    return F.lower(strip_ws(c))


def lower_no_ws(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.lower(col), r"\s+", "")


def contains_ci(c, term: str) -> Column:
    """Case-insensitive literal substring test; NULL text never matches."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.lower(col).contains(term.lower()), F.lit(False))


def contains_any_ci(c, terms) -> Column:
    out = F.lit(False)
    for t in terms:
        out = out | contains_ci(c, t)
    return out


def adult_total(adults="num_adults", price="price_per_person") -> Column:
    """adults x price, decimal(21,2)."""
    return F.col(adults) * F.col(price)


def child_total(children="num_children", price="price_per_person") -> Column:
    """children x price x 0.5, exact, decimal(23,3)."""
    return F.col(children) * F.col(price) * half()


def party_total(adults="num_adults", children="num_children", price="price_per_person") -> Column:
    """Unrounded party price, decimal(24,3): adults pay full price, children half."""
    return adult_total(adults, price) + child_total(children, price)


def rounded_total(adults="num_adults", children="num_children", price="price_per_person") -> Column:
    """Party price rounded half up to satang, as printed on tickets and invoices."""
    return party_total(adults, children, price).cast("decimal(12,2)")


def party_size(adults="num_adults", children="num_children") -> Column:
    return F.col(adults) + F.coalesce(F.col(children), F.lit(0))


def ticket_number(c="booking_id") -> Column:
    """The booking id zero-padded to at least six digits; longer ids are never cut."""
    return F.format_string("%06d", F.col(c))


def ticket_code(c="booking_id") -> Column:
    return F.concat(F.lit("TC-"), ticket_number(c))


def english_name() -> Column:
    """English tour name, falling back to the native name only when it is NULL ('' stays '')."""
    return F.coalesce(F.col("tour_name_en"), F.col("package_name"))


def english_destination() -> Column:
    return F.coalesce(F.col("destination_en"), F.col("destination"))


def baht_text(c) -> Column:
    """Whole baht with comma thousands separators, truncating the satang (1999.99 -> '1,999')."""
    col = F.col(c) if isinstance(c, str) else c
    whole = col.cast("long")
    return F.when(whole >= 1000, F.format_number(whole, 0)).otherwise(whole.cast("string"))


PAYMENT_STATUS_LIST = PAYMENT_STATUSES
