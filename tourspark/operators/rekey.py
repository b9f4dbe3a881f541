"""Fresh keys for a whole database: each table's rows get 1, 2, 3 ... and foreign keys follow.

Only a table's keys are numbered and joined to its parents' keys; the wide rows are joined to
the finished key list once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourspark.operators.maintenance import typed_columns
from tourspark.operators.ranking import seq_rank
from tourspark.sources.schemas import SPECS

# The parent whose new key a key list shows, per table that has one.
PARENT_COLUMN = {"schedules": "package_id", "bookings": "schedule_id", "payments": "booking_id"}


def new_keys(name: str, rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """source_id, new_id and the translated foreign keys of the rows of ``name`` that can be loaded.

    ``parents`` holds the key lists of the tables loaded before.  A row that names a missing
    parent isn't loaded and takes up no key; a NULL reference stays NULL.
    """
    spec = SPECS[name]
    refs = [column for column, _, _ in spec.foreign_keys]
    found = rows.select(F.col(spec.key).alias("source_id"), *refs)
    for column, parent, _ in spec.foreign_keys:
        keys = parents[parent].select(F.col("source_id").alias(column), F.col("new_id").alias("_parent"))
        optional = column not in spec.not_null
        joined = found.join(keys, column, "left")
        loadable = F.col("_parent").isNotNull() | (F.col(column).isNull() if optional else F.lit(False))
        found = joined.where(loadable).withColumn(column, F.col("_parent")).drop("_parent")
    return seq_rank(found, seq="source_id", name="new_id").select("source_id", F.col("new_id").cast("long"), *refs)


def rekeyed(name: str, rows: DataFrame, keys: DataFrame, now: datetime) -> DataFrame:
    """The loaded rows of ``name`` under their new keys, with column defaults in place of NULLs."""
    spec = SPECS[name]
    refs = [column for column, _, _ in spec.foreign_keys]
    moved = rows.drop(*refs).join(keys.withColumnRenamed("source_id", spec.key), spec.key)
    return moved.select(F.col("new_id").alias(spec.key), *typed_columns(name, moved, now)).select(*spec.columns)


def load_report(name: str, rows: DataFrame, keys: DataFrame) -> DataFrame:
    """One line per source row: its old and new key, and its parent's new key."""
    parent = F.col(PARENT_COLUMN[name]) if name in PARENT_COLUMN else F.lit(None).cast("long")
    listed = keys.select("source_id", "new_id", parent.alias("parent_id"))
    return (rows.select(F.col(SPECS[name].key).alias("source_id")).join(listed, "source_id", "left")
            .select(F.lit(name).alias("table_name"), "source_id", "new_id", "parent_id"))


# Reference SQL (DuckDB).
NEW_KEYS_SQL = """
WITH e AS (SELECT employee_id AS o, row_number() OVER (ORDER BY employee_id) AS n FROM employees),
g AS (SELECT guide_id AS o, row_number() OVER (ORDER BY guide_id) AS n FROM guides),
c AS (SELECT customer_id AS o, row_number() OVER (ORDER BY customer_id) AS n FROM customers),
p AS (SELECT package_id AS o, row_number() OVER (ORDER BY package_id) AS n FROM packages),
a AS (SELECT log_id AS o, row_number() OVER (ORDER BY log_id) AS n FROM audit_logs),
s AS (SELECT s.schedule_id AS o, row_number() OVER (ORDER BY s.schedule_id) AS n, p.n AS parent
      FROM schedules s JOIN p ON s.package_id = p.o WHERE s.guide_id IS NULL OR s.guide_id IN (SELECT o FROM g)),
b AS (SELECT b.booking_id AS o, row_number() OVER (ORDER BY b.booking_id) AS n, s.n AS parent
      FROM bookings b JOIN s ON b.schedule_id = s.o JOIN c ON b.customer_id = c.o),
y AS (SELECT y.payment_id AS o, row_number() OVER (ORDER BY y.payment_id) AS n, b.n AS parent
      FROM payments y JOIN b ON y.booking_id = b.o)
SELECT 'employees' AS table_name, o AS source_id, n AS new_id, CAST(NULL AS BIGINT) AS parent_id FROM e
UNION ALL SELECT 'guides', o, n, NULL FROM g UNION ALL SELECT 'customers', o, n, NULL FROM c
UNION ALL SELECT 'packages', o, n, NULL FROM p UNION ALL SELECT 'audit_logs', o, n, NULL FROM a
UNION ALL SELECT 'schedules', t.schedule_id, s.n, s.parent FROM schedules t LEFT JOIN s ON s.o = t.schedule_id
UNION ALL SELECT 'bookings', t.booking_id, b.n, b.parent FROM bookings t LEFT JOIN b ON b.o = t.booking_id
UNION ALL SELECT 'payments', t.payment_id, y.n, y.parent FROM payments t LEFT JOIN y ON y.o = t.payment_id
"""
