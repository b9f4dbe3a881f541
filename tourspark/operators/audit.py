"""Audit trail: actor names, newest-first positions, and appending log rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourspark.functions.columns import fold_text, norm_command
from tourspark.operators.ranking import balanced_position, seq_rank

# Lifecycle commands and the table each one changes.
COMMAND_TABLES = {"pay_later": "Bookings", "submit_payment": "Payments", "approve": "Bookings",
                  "verify": "Bookings", "cancel": "Bookings"}
LIFECYCLE_COMMANDS = list(COMMAND_TABLES)


def with_actor_names(logs: DataFrame, employees: DataFrame) -> DataFrame:
    """Adds performed_by_name: the employee's name, unless the actor is a customer or guest; else the id as text.

    Customer and employee ids overlap, so a row tagged as a customer or guest
    action never takes an employee's name.
    """
    names = employees.select(F.col("employee_id").alias("performed_by"), F.col("full_name").alias("_employee_name"))
    not_staff = fold_text(F.trim(F.col("actor_type"))).isin("customer", "guest")
    return (logs.join(names, "performed_by", "left")
            .withColumn("performed_by_name",
                        F.when(F.col("performed_by").isNull(), F.lit(None).cast("string"))
                        .when(F.coalesce(not_staff, F.lit(False)) | F.col("_employee_name").isNull(),
                              F.col("performed_by").cast("string"))
                        .otherwise(F.col("_employee_name")))
            .drop("_employee_name"))


def newest_first() -> list[Column]:
    return [F.col("log_date").desc(), F.col("log_id").desc()]


def audit_trail(logs: DataFrame, employees: DataFrame) -> DataFrame:
    """Every log row with the actor's name and its position, newest log_date first (ties: higher id first).

    Positions come from range partitions of (log_date, log_id), so no single task sorts
    the whole log, however busy one hour is.
    """
    named = with_actor_names(logs, employees)
    ranked = balanced_position(named, ["log_date", "log_id"], descending=True)
    return ranked.select("log_id", "table_name", "action", "performed_by", "performed_by_name", "details",
                         "log_date", "position")


def recent_audit(logs: DataFrame, employees: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest log rows (a distributed top-k), named after the top-k."""
    top = logs.orderBy(*newest_first()).limit(n)
    return with_actor_names(top, employees).select("log_id", "table_name", "action", "performed_by_name", "details",
                                                   "log_date")


def lifecycle_changes(commands: DataFrame) -> DataFrame:
    """Distinct lifecycle command rows (redelivered copies once) with the normalised command."""
    return (commands.dropDuplicates(["seq"])
            .withColumn("command", norm_command("command"))
            .where(F.col("command").isin(LIFECYCLE_COMMANDS)))


def audit_rows(changes: DataFrame, last_log_id: Column, table: Column, action: Column, details: Column,
               performed_by: Column, actor_type: Column, log_date: Column) -> DataFrame:
    """New log rows for ``changes`` (which carry a unique ``seq``): ids continue after ``last_log_id`` by seq."""
    ranked = seq_rank(changes)
    return ranked.select("seq", (last_log_id + F.col("rank")).alias("log_id"), table.alias("table_name"),
                         action.alias("action"), performed_by.cast("long").alias("performed_by"),
                         actor_type.alias("actor_type"), details.alias("details"), log_date.alias("log_date"))


def append_audit(commands: DataFrame, audit_logs: DataFrame) -> DataFrame:
    """One UPDATE log row per lifecycle command; log ids follow the current maximum in seq order."""
    last = audit_logs.select(F.coalesce(F.max("log_id"), F.lit(0))).scalar()
    changes = lifecycle_changes(commands)
    table = F.when(F.col("command") == "submit_payment", F.lit("Payments")).otherwise(F.lit("Bookings"))
    details = F.concat(F.lit("BookingID="), F.col("booking_id").cast("string"), F.lit(" "), F.col("command"))
    return audit_rows(changes, last, table, F.lit("UPDATE"), details, F.col("actor_id"), F.col("actor_type"),
                      F.col("ts"))


_NAMES_SQL = """CASE WHEN l.performed_by IS NULL THEN NULL
            WHEN coalesce(lower(trim(l.actor_type)) IN ('customer', 'guest'), false) OR e.full_name IS NULL
              THEN CAST(l.performed_by AS VARCHAR)
            ELSE e.full_name END"""

AUDIT_TRAIL_SQL = f"""
SELECT l.log_id, l.table_name, l.action, l.performed_by, {_NAMES_SQL} AS performed_by_name, l.details, l.log_date,
       row_number() OVER (ORDER BY l.log_date DESC, l.log_id DESC) AS position
FROM audit_logs l LEFT JOIN employees e ON e.employee_id = l.performed_by
"""

RECENT_AUDIT_SQL = f"""
SELECT l.log_id, l.table_name, l.action, {_NAMES_SQL} AS performed_by_name, l.details, l.log_date
FROM (SELECT * FROM audit_logs ORDER BY log_date DESC, log_id DESC LIMIT 5) l
LEFT JOIN employees e ON e.employee_id = l.performed_by
"""

APPEND_AUDIT_SQL = """
SELECT seq, (SELECT coalesce(max(log_id), 0) FROM audit_logs) + row_number() OVER (ORDER BY seq) AS log_id,
       CASE WHEN cmd = 'submit_payment' THEN 'Payments' ELSE 'Bookings' END AS table_name, 'UPDATE' AS action,
       actor_id AS performed_by, actor_type, 'BookingID=' || CAST(booking_id AS VARCHAR) || ' ' || cmd AS details,
       ts AS log_date
FROM (SELECT DISTINCT seq, ts, booking_id, lower(trim(command)) AS cmd, actor_id, actor_type FROM commands)
WHERE cmd IN ('pay_later', 'submit_payment', 'approve', 'verify', 'cancel')
"""
