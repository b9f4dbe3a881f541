"""One declarative spec per domain table.

Each spec holds the Spark schema, the key, the columns that may not be NULL,
foreign keys, allowed status values, length limits and defaults.  Loading,
validation and mutation all read these specs; nothing is inferred from files.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Booking statuses, in their canonical spelling.
BOOKING_STATUSES = ["Pending", "PendingReview", "Approved", "Confirmed", "Cancelled", "PayLater"]
# Payment statuses, in their canonical spelling.
PAYMENT_STATUSES = ["Pending", "Completed", "Failed", "Refunded"]
# Default meaning "the time of the insert" (the caller's ``now``).
NOW_DEFAULT = "<now>"
# Audit actions offered by the admin form.
AUDIT_ACTIONS = ["INSERT", "UPDATE", "DELETE", "LOGIN", "LOGOUT"]


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: str
    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[tuple[str, str, str], ...] = ()  # (column, parent table, parent key)
    statuses: tuple[str, ...] = ()
    status_column: str | None = None
    max_length: dict = field(default_factory=dict)
    defaults: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


L, I, S, B = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()
D, TS = T.DateType(), T.TimestampNTZType()

SPECS: dict[str, TableSpec] = {
    "customers": TableSpec(
        "customers",
        _schema(("customer_id", L), ("full_name", S), ("email", S), ("phone", S), ("passport", S),
                ("date_of_birth", D), ("nationality", S), ("address", S), ("created_date", TS)),
        key="customer_id", not_null=("customer_id", "full_name", "email", "created_date"), unique=("email",),
        max_length={"full_name": 100, "email": 255, "phone": 20, "passport": 50, "nationality": 50},
        defaults={"created_date": NOW_DEFAULT}),
    "employees": TableSpec(
        "employees",
        _schema(("employee_id", L), ("full_name", S), ("email", S), ("role", S), ("is_active", B),
                ("created_date", TS)),
        key="employee_id", not_null=("employee_id", "full_name", "email", "role", "is_active", "created_date"),
        unique=("email",), max_length={"full_name": 100, "email": 255, "role": 50},
        defaults={"role": "Sales", "is_active": True, "created_date": NOW_DEFAULT}),
    "guides": TableSpec(
        "guides",
        _schema(("guide_id", L), ("full_name", S), ("phone", S), ("email", S), ("languages", S),
                ("is_active", B)),
        key="guide_id", not_null=("guide_id", "full_name", "is_active"),
        max_length={"full_name": 100, "phone": 20, "email": 255, "languages": 255},
        defaults={"is_active": True}),
    "packages": TableSpec(
        "packages",
        _schema(("package_id", L), ("package_name", S), ("tour_name_en", S), ("destination", S),
                ("destination_en", S), ("price_per_person", T.DecimalType(10, 2)), ("description", S),
                ("image_url", S), ("duration_days", I), ("created_date", TS)),
        key="package_id", not_null=("package_id", "package_name", "destination", "price_per_person", "created_date"),
        max_length={"package_name": 255, "tour_name_en": 255, "destination": 255, "destination_en": 255,
                    "image_url": 500},
        defaults={"price_per_person": 0, "created_date": NOW_DEFAULT}),
    "schedules": TableSpec(
        "schedules",
        _schema(("schedule_id", L), ("package_id", L), ("departure_date", D), ("return_date", D),
                ("total_seats", I), ("guide_id", L)),
        key="schedule_id", not_null=("schedule_id", "package_id", "departure_date", "return_date", "total_seats"),
        foreign_keys=(("package_id", "packages", "package_id"), ("guide_id", "guides", "guide_id")),
        defaults={"total_seats": 20}),
    "bookings": TableSpec(
        "bookings",
        _schema(("booking_id", L), ("customer_id", L), ("schedule_id", L), ("num_adults", I),
                ("num_children", I), ("booking_date", TS), ("status", S)),
        key="booking_id",
        not_null=("booking_id", "customer_id", "schedule_id", "num_adults", "num_children", "booking_date", "status"),
        foreign_keys=(("customer_id", "customers", "customer_id"), ("schedule_id", "schedules", "schedule_id")),
        statuses=tuple(BOOKING_STATUSES), status_column="status", max_length={"status": 20},
        defaults={"num_adults": 1, "num_children": 0, "status": "Pending", "booking_date": NOW_DEFAULT}),
    "payments": TableSpec(
        "payments",
        _schema(("payment_id", L), ("booking_id", L), ("amount", T.DecimalType(12, 2)), ("payment_date", TS),
                ("payment_method", S), ("status", S)),
        key="payment_id", not_null=("payment_id", "booking_id", "amount", "payment_date", "status"),
        foreign_keys=(("booking_id", "bookings", "booking_id"),),
        statuses=tuple(PAYMENT_STATUSES), status_column="status",
        max_length={"payment_method": 50, "status": 20}, defaults={"status": "Pending", "payment_date": NOW_DEFAULT}),
    "audit_logs": TableSpec(
        "audit_logs",
        _schema(("log_id", L), ("table_name", S), ("action", S), ("performed_by", L), ("details", S),
                ("log_date", TS), ("actor_type", S)),
        key="log_id", not_null=("log_id", "table_name", "action", "log_date"),
        max_length={"table_name": 100, "action": 50}, defaults={"log_date": NOW_DEFAULT}),
    # Request tables: form posts and lifecycle commands, ordered by seq.
    "commands": TableSpec(
        "commands",
        _schema(("seq", L), ("ts", TS), ("booking_id", L), ("command", S), ("actor_id", L), ("actor_type", S),
                ("actor_role", S)),
        key="seq", not_null=("seq", "ts", "booking_id", "command")),
    "booking_requests": TableSpec(
        "booking_requests",
        _schema(("seq", L), ("ts", TS), ("customer_id", L), ("schedule_id", L), ("num_adults", I),
                ("num_children", I)),
        key="seq", not_null=("seq", "ts", "customer_id", "schedule_id", "num_adults")),
    "guest_requests": TableSpec(
        "guest_requests",
        _schema(("seq", L), ("ts", TS), ("package_id", L), ("full_name", S), ("email", S), ("phone", S),
                ("travel_date", S), ("time_slot", S), ("num_adults", S), ("num_children", S),
                ("accommodation", S), ("guide_name", S)),
        key="seq", not_null=("seq", "ts", "package_id")),
    "registrations": TableSpec(
        "registrations",
        _schema(("seq", L), ("ts", TS), ("first_name", S), ("last_name", S), ("email", S), ("phone", S),
                ("doc_type", S), ("passport", S), ("dob", S), ("nationality", S), ("address", S)),
        key="seq", not_null=("seq", "ts")),
    "access_requests": TableSpec(
        "access_requests",
        _schema(("request_id", L), ("ts", TS), ("action", S), ("booking_id", L), ("actor_id", L), ("actor_type", S),
                ("actor_role", S)),
        key="request_id", not_null=("request_id", "ts", "action")),
    "admin_changes": TableSpec(
        "admin_changes",
        _schema(("seq", L), ("ts", TS), ("employee_id", L), ("operation", S), ("booking_id", L), ("customer_id", L),
                ("schedule_id", L), ("num_adults", S), ("num_children", S), ("status", S)),
        key="seq", not_null=("seq", "ts", "employee_id", "operation")),
    # What streams keep between micro-batches: the state of each commanded booking (``stored_status`` as it was
    # written before any command), and the figures of each package.
    "booking_states": TableSpec(
        "booking_states",
        _schema(("booking_id", L), ("customer_id", L), ("stored_status", S), ("state", I), ("last_seq", L), ("applied", L)),
        key="booking_id"),
    "package_figures": TableSpec(
        "package_figures",
        _schema(("package_id", L), ("tour_name", S), ("revenue", T.DecimalType(34, 3)), ("booking_count", L)),
        key="package_id"),
    # What each employee was called and did from a moment on, and audit rows with the actor as they were then.
    "staff_history": TableSpec(
        "staff_history",
        _schema(("employee_id", L), ("history", T.ArrayType(_schema(("starts", TS), ("name", S), ("role", S), ("is_active", B))))),
        key="employee_id"),
    "staff_actions": TableSpec(
        "staff_actions",
        _schema(("log_id", L), ("log_date", TS), ("table_name", S), ("action", S), ("performed_by", L), ("staff_id", L),
                ("actor_name", S), ("actor_role", S), ("was_active", B)),
        key="log_id"),
    # The change feed of bookings: each row holds a booking as it is after the change.
    "booking_changes": TableSpec(
        "booking_changes",
        _schema(("change_id", L), ("ts", TS), ("deleted", B), ("booking_id", L), ("customer_id", L), ("schedule_id", L),
                ("num_adults", I), ("num_children", I), ("booking_date", TS), ("status", S)),
        key="change_id", not_null=("change_id", "ts", "deleted", "booking_id")),
    "booking_extras": TableSpec(
        "booking_extras",
        _schema(("booking_id", L), ("time_slot", S), ("accommodation", S), ("guide_name", S)),
        key="booking_id", not_null=("booking_id",)),
}

# The eight tables that make up a domain snapshot, parents before children.
DOMAIN_TABLES = ["customers", "employees", "guides", "packages", "schedules", "bookings", "payments", "audit_logs"]

BOOKING_EXTRAS_SCHEMA = _schema(("booking_id", L), ("time_slot", S), ("accommodation", S), ("guide_name", S))
