"""Table definitions for the bike rental operational database, its change logs and its upload archive."""

from spokehouse.model.table import (
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    MONEY,
    TEXT,
    TIMESTAMP,
    Field,
    Table,
    id_block_partition_expr,
)

USERS = Table(
    "users",
    (
        Field("user_phone", TEXT, max_length=12),
        Field("user_name", TEXT, max_length=40),
        Field("email", TEXT, max_length=100, required=False, unique=True),
        Field("birth_date", DATE),
        Field("registration_date", DATE),
    ),
    upload_columns=(
        "user_phone",
        "user_name",
        "email",
        "registration_date",
        "birth_date",
    ),
)

BIKE_TYPES = Table(
    "bike_types", (Field("bike_type", TEXT, max_length=50), Field("hourly_rate", MONEY))
)

BIKES = Table(
    "bikes",
    (
        Field("bike_serial_number", BIGINT),
        BIKE_TYPES.pointer(),
        Field("bike_model", TEXT, max_length=50),
        Field("bike_status", TEXT, max_length=11),
    ),
)

STATIONS = Table(
    "stations",
    (
        Field("station_name", TEXT, max_length=255),
        Field("station_location", TEXT, max_length=255, unique=True),
        Field("capacity", INT),
    ),
)

RENTALS = Table(
    "rentals",
    (
        Field("rental_id", BIGINT),
        USERS.pointer(),
        BIKES.pointer(),
        STATIONS.pointer(),
        Field("start_time", TIMESTAMP),
        Field("end_time", TIMESTAMP, required=False),
        Field("total_price", MONEY, required=False),
        Field("recorded_at", TIMESTAMP),
    ),
    partition_by=id_block_partition_expr("rental_id"),
    upload_columns=(
        "rental_id",
        "user_phone",
        "bike_serial_number",
        "station_name",
        "start_time",
        "end_time",
        "total_price",
    ),
)

MAINTENANCE = Table(
    "maintenance",
    (
        Field("maintenance_id", BIGINT),
        BIKES.pointer(),
        STATIONS.pointer(),
        Field("job_description", TEXT),
        Field("date_start", DATE),
        Field("date_end", DATE, required=False),
        Field("job_cost", MONEY),
        Field("recorded_at", TIMESTAMP),
    ),
    upload_columns=(
        "maintenance_id",
        "bike_serial_number",
        "station_name",
        "job_description",
        "date_start",
        "date_end",
        "job_cost",
    ),
)

PAYMENTS = Table(
    "payments",
    (
        Field("payment_id", BIGINT),
        RENTALS.pointer(),
        Field("amount", MONEY),
        Field("payment_time", TIMESTAMP),
        Field("payment_method", TEXT, max_length=50),
    ),
    partition_by=id_block_partition_expr("rental_id"),
)

FEEDBACKS = Table(
    "feedbacks",
    (
        Field("feedback_id", BIGINT),
        RENTALS.pointer(),
        USERS.pointer(),
        Field("rate", INT, required=False, between=(1, 5)),
        Field("comment_text", TEXT, required=False),
    ),
)

OPERATIONAL_TABLES = (
    USERS,
    BIKE_TYPES,
    BIKES,
    STATIONS,
    RENTALS,
    MAINTENANCE,
    PAYMENTS,
    FEEDBACKS,
)

# Each CDC record holds the row's full after-image, or its before-image for a delete.
CHANGE_ID = Field("change_id", BIGINT)
CHANGED_AT = Field("changed_at", TIMESTAMP)
IS_DELETED = Field("is_deleted", BOOLEAN)

USER_CHANGES = Table("user_changes", (CHANGE_ID, CHANGED_AT, IS_DELETED, *USERS.fields))
BIKE_CHANGES = Table("bike_changes", (CHANGE_ID, CHANGED_AT, *BIKES.fields))
RENTAL_CHANGES = Table(
    "rental_changes", (CHANGE_ID, CHANGED_AT, IS_DELETED, *RENTALS.upload_fields)
)

UPLOAD_LINES = Table(
    "upload_lines",
    (Field("file_name", TEXT), Field("line_no", INT), Field("line_text", TEXT)),
)
