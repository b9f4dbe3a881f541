"""Constraint checks driven by the table specs: canonical load with quarantine and the violation list.

Row-level rules (not-null, status lists, lengths, warnings) are evaluated in one
pass per table into an array of violated rule names that is then exploded;
rules that need other rows (repeated keys, shared emails, foreign keys) are
aggregations and anti joins, so a hot key is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourspark.functions.columns import canonical_status, norm_email, status_in
from tourspark.sources.schemas import BOOKING_STATUSES, PAYMENT_STATUSES, SPECS

# Columns each table must fill, as checked by the nightly audit.
AUDIT_NOT_NULL = {
    "customers": ["full_name", "email"],
    "packages": ["package_name", "destination", "price_per_person"],
    "schedules": ["package_id", "departure_date", "return_date", "total_seats"],
    "bookings": SPECS["bookings"].columns,
    "payments": ["booking_id", "amount", "payment_date", "status"],
}
# Foreign keys the nightly audit follows: (table, column, parent table, parent key).
AUDIT_FOREIGN_KEYS = [
    ("schedules", "package_id", "packages", "package_id"),
    ("schedules", "guide_id", "guides", "guide_id"),
    ("bookings", "customer_id", "customers", "customer_id"),
    ("bookings", "schedule_id", "schedules", "schedule_id"),
    ("payments", "booking_id", "bookings", "booking_id"),
]
NAME_LIMIT = 100
EMAIL_UNIQUE_TABLES = ["customers", "employees"]


def canonicalize(name: str, df: DataFrame) -> DataFrame:
    """Statuses rewritten to their canonical spelling (when they match ignoring case and trailing
    spaces) and emails trimmed and lowercased."""
    out = df
    if name == "bookings":
        out = out.withColumn("status", F.coalesce(canonical_status("status", BOOKING_STATUSES), F.col("status")))
    if name == "payments":
        out = out.withColumn("status", F.coalesce(canonical_status("status", PAYMENT_STATUSES), F.col("status")))
    if "email" in df.columns and name in ("customers", "employees", "guides"):
        out = out.withColumn("email", norm_email("email"))
    return out


def _rules_array(conds: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(c, F.lit(rule)) for rule, c in conds]))


def load_with_quarantine(name: str, df: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Canonical rows of one table with a ``_reasons`` array; empty means the row is kept.

    Foreign keys are checked against the parents as read, so a row whose parent
    was itself quarantined is kept.
    """
    spec = SPECS[name]
    rows = canonicalize(name, df)
    conds = [("not_null", F.lit(False) if not spec.not_null else
              F.greatest(*[F.col(c).isNull() for c in spec.not_null]) if len(spec.not_null) > 1
              else F.col(spec.not_null[0]).isNull())]
    if spec.status_column:
        conds.append(("status", F.coalesce(~F.col(spec.status_column).isin(list(spec.statuses)), F.lit(False))))
    repeated = rows.groupBy(spec.key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(
        spec.key, F.lit(True).alias("_dup"))
    checked = rows.join(repeated, spec.key, "left")
    conds.append(("duplicate_key", F.col("_dup").isNotNull()))
    for col, parent, pkey in spec.foreign_keys:
        ids = parents[parent].select(F.col(pkey).alias(col)).distinct().withColumn(f"_fk_{col}", F.lit(True))
        checked = checked.join(ids, col, "left")
        conds.append(("fk", F.col(col).isNotNull() & F.col(f"_fk_{col}").isNull()))
    reasons = _rules_array(conds)
    return checked.withColumn("_reasons", reasons).select(*df.columns, "_reasons")


def violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table_name, key_value, rule) violated."""
    parts = []
    for name, df in tables.items():
        spec = SPECS[name]
        key_text = F.col(spec.key).cast("string")
        conds = []
        nn = AUDIT_NOT_NULL.get(name)
        if nn:
            conds.append(("not_null", F.greatest(*[F.col(c).isNull() for c in nn]) if len(nn) > 1
                          else F.col(nn[0]).isNull()))
        if name == "bookings":
            conds.append(("status_check", F.coalesce(~status_in("status", *BOOKING_STATUSES), F.lit(False))))
            conds.append(("party_warning", F.coalesce(F.col("num_adults") < 1, F.lit(False))))
        if name == "payments":
            conds.append(("status_check", F.coalesce(~status_in("status", *PAYMENT_STATUSES), F.lit(False))))
        if "full_name" in df.columns:
            conds.append(("length", F.coalesce(F.length("full_name") > NAME_LIMIT, F.lit(False))))
        if conds:
            parts.append(df.select(F.lit(name).alias("table_name"), key_text.alias("key_value"),
                                   F.explode(_rules_array(conds)).alias("rule")))
        parts.append(df.groupBy(spec.key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
                     .select(F.lit(name).alias("table_name"), key_text.alias("key_value"),
                             F.lit("duplicate_key").alias("rule")))
        if name in EMAIL_UNIQUE_TABLES:
            e = df.select(spec.key, norm_email("email").alias("_e")).where(F.col("_e").isNotNull())
            shared = e.groupBy("_e").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_e")
            parts.append(e.join(shared, "_e", "left_semi").select(F.lit(name).alias("table_name"),
                                                                  key_text.alias("key_value"),
                                                                  F.lit("email_unique").alias("rule")))
    for table, col, parent, pkey in AUDIT_FOREIGN_KEYS:
        if table in tables and parent in tables:
            child = tables[table].where(F.col(col).isNotNull())
            missing = child.join(tables[parent].select(F.col(pkey).alias(col)), col, "left_anti")
            parts.append(missing.select(F.lit(table).alias("table_name"),
                                        F.col(SPECS[table].key).cast("string").alias("key_value"),
                                        F.lit("fk").alias("rule")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def status_list_check(bookings: DataFrame, proposed: list[str]) -> DataFrame:
    """Stored status values a proposed list would reject, with their row counts and canonical spelling."""
    counts = bookings.groupBy("status").agg(F.count(F.lit(1)).alias("row_count"))
    return (counts.where(~F.coalesce(status_in("status", *proposed), F.lit(False)))
            .select("status", "row_count", canonical_status("status", BOOKING_STATUSES).alias("canonical")))



NIGHTLY_CONSTRAINT_AUDIT_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS key_value, 'not_null' AS rule FROM customers WHERE full_name IS NULL OR email IS NULL
  UNION ALL SELECT 'packages', CAST(package_id AS VARCHAR), 'not_null' FROM packages WHERE package_name IS NULL OR destination IS NULL OR price_per_person IS NULL
  UNION ALL SELECT 'schedules', CAST(schedule_id AS VARCHAR), 'not_null' FROM schedules WHERE package_id IS NULL OR departure_date IS NULL OR return_date IS NULL OR total_seats IS NULL
  UNION ALL SELECT 'bookings', CAST(booking_id AS VARCHAR), 'not_null' FROM bookings WHERE booking_id IS NULL OR customer_id IS NULL OR schedule_id IS NULL OR num_adults IS NULL OR num_children IS NULL OR booking_date IS NULL OR status IS NULL
  UNION ALL SELECT 'payments', CAST(payment_id AS VARCHAR), 'not_null' FROM payments WHERE booking_id IS NULL OR amount IS NULL OR payment_date IS NULL OR status IS NULL
  UNION ALL SELECT 'bookings', CAST(booking_id AS VARCHAR), 'status_check' FROM bookings WHERE lower(rtrim(status)) NOT IN ('pending', 'pendingreview', 'approved', 'confirmed', 'cancelled', 'paylater')
  UNION ALL SELECT 'payments', CAST(payment_id AS VARCHAR), 'status_check' FROM payments WHERE lower(rtrim(status)) NOT IN ('pending', 'completed', 'failed', 'refunded')
  UNION ALL SELECT 'bookings', CAST(booking_id AS VARCHAR), 'party_warning' FROM bookings WHERE num_adults < 1
  UNION ALL SELECT 'customers', CAST(customer_id AS VARCHAR), 'length' FROM customers WHERE length(full_name) > 100
  UNION ALL SELECT 'employees', CAST(employee_id AS VARCHAR), 'length' FROM employees WHERE length(full_name) > 100
  UNION ALL SELECT 'guides', CAST(guide_id AS VARCHAR), 'length' FROM guides WHERE length(full_name) > 100
  UNION ALL SELECT 'customers', CAST(customer_id AS VARCHAR), 'duplicate_key' FROM customers GROUP BY customer_id HAVING count(*) > 1
  UNION ALL SELECT 'employees', CAST(employee_id AS VARCHAR), 'duplicate_key' FROM employees GROUP BY employee_id HAVING count(*) > 1
  UNION ALL SELECT 'guides', CAST(guide_id AS VARCHAR), 'duplicate_key' FROM guides GROUP BY guide_id HAVING count(*) > 1
  UNION ALL SELECT 'packages', CAST(package_id AS VARCHAR), 'duplicate_key' FROM packages GROUP BY package_id HAVING count(*) > 1
  UNION ALL SELECT 'schedules', CAST(schedule_id AS VARCHAR), 'duplicate_key' FROM schedules GROUP BY schedule_id HAVING count(*) > 1
  UNION ALL SELECT 'bookings', CAST(booking_id AS VARCHAR), 'duplicate_key' FROM bookings GROUP BY booking_id HAVING count(*) > 1
  UNION ALL SELECT 'payments', CAST(payment_id AS VARCHAR), 'duplicate_key' FROM payments GROUP BY payment_id HAVING count(*) > 1
  UNION ALL SELECT 'audit_logs', CAST(log_id AS VARCHAR), 'duplicate_key' FROM audit_logs GROUP BY log_id HAVING count(*) > 1
  UNION ALL SELECT 'customers', CAST(customer_id AS VARCHAR), 'email_unique' FROM customers WHERE lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) IN
      (SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) FROM customers WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'employees', CAST(employee_id AS VARCHAR), 'email_unique' FROM employees WHERE lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) IN
      (SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) FROM employees WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'schedules', CAST(schedule_id AS VARCHAR), 'fk' FROM schedules WHERE package_id IS NOT NULL AND package_id NOT IN (SELECT package_id FROM packages WHERE package_id IS NOT NULL)
  UNION ALL SELECT 'schedules', CAST(schedule_id AS VARCHAR), 'fk' FROM schedules WHERE guide_id IS NOT NULL AND guide_id NOT IN (SELECT guide_id FROM guides WHERE guide_id IS NOT NULL)
  UNION ALL SELECT 'bookings', CAST(booking_id AS VARCHAR), 'fk' FROM bookings WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'bookings', CAST(booking_id AS VARCHAR), 'fk' FROM bookings WHERE schedule_id IS NOT NULL AND schedule_id NOT IN (SELECT schedule_id FROM schedules WHERE schedule_id IS NOT NULL)
  UNION ALL SELECT 'payments', CAST(payment_id AS VARCHAR), 'fk' FROM payments WHERE booking_id IS NOT NULL AND booking_id NOT IN (SELECT booking_id FROM bookings WHERE booking_id IS NOT NULL)
)
"""

STATUS_LIST_CHECK_SQL = """
SELECT status, count(*) AS row_count,
       CASE lower(rtrim(status)) WHEN 'pending' THEN 'Pending' WHEN 'pendingreview' THEN 'PendingReview'
            WHEN 'approved' THEN 'Approved' WHEN 'confirmed' THEN 'Confirmed' WHEN 'cancelled' THEN 'Cancelled'
            WHEN 'paylater' THEN 'PayLater' END AS canonical
FROM bookings WHERE coalesce(lower(rtrim(status)) NOT IN ('pending', 'confirmed', 'cancelled'), true)
GROUP BY status
"""
