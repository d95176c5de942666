"""The star schema: five dimensions, two fact tables loaded by a refresh, and two loaded by other jobs."""

from spokehouse.model.table import (
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    MONEY,
    MONEY_TOTAL,
    TEXT,
    Field,
    Table,
    id_block_partition_expr,
)

# Default fact filters, which a load can override: the reporting year and the bike statuses to include rides for.
REPORT_YEAR = 2024
RENTABLE_STATUSES = ("available",)

VALIDITY_FIELDS = (
    Field("is_current", BOOLEAN),
    Field("start_date", DATE),
    Field("end_date", DATE, required=False),
)

DIM_USERS = Table(
    "dim_users",
    (
        Field("user_id", BIGINT),
        Field("user_phone", TEXT),
        Field("user_name", TEXT),
        Field("email", TEXT, required=False),
        Field("registration_date", DATE),
        Field("birth_date", DATE),
        *VALIDITY_FIELDS,
        Field("first_change_id", BIGINT, required=False),
    ),
    generated_key=True,
    natural_key=("user_phone",),
)

DIM_BIKE_TYPES = Table(
    "dim_bike_types",
    (
        Field("bike_type_id", BIGINT),
        Field("bike_type", TEXT),
        Field("hourly_rate", MONEY),
    ),
    generated_key=True,
    natural_key=("bike_type",),
)

DIM_BIKES = Table(
    "dim_bikes",
    (
        Field("bike_id", BIGINT),
        Field("bike_serial_number", BIGINT),
        DIM_BIKE_TYPES.pointer(required=False),
        Field("bike_model", TEXT, required=False),
        Field("bike_status", TEXT, required=False),
        *VALIDITY_FIELDS,
    ),
    generated_key=True,
    natural_key=("bike_serial_number",),
)

DIM_STATIONS = Table(
    "dim_stations",
    (
        Field("station_id", BIGINT),
        Field("station_name", TEXT),
        Field("station_location", TEXT, required=False),
        Field("capacity", INT, required=False),
    ),
    generated_key=True,
    natural_key=("station_name",),
)

DIM_TIME = Table(
    "dim_time",
    (
        Field("time_id", BIGINT),
        Field("date", DATE),
        Field("day", INT),
        Field("month", INT),
        Field("year", INT),
        Field("quarter", INT),
        Field("day_of_week", TEXT),
        Field("is_weekend", BOOLEAN),
    ),
    generated_key=True,
    natural_key=("date",),
)

# The total_ columns are lifetime aggregates per rider or bike. They repeat on every fact row and must not be summed.
FACT_RENTALS = Table(
    "fact_rentals",
    (
        Field("fact_id", BIGINT),
        DIM_USERS.pointer(required=False),
        DIM_BIKES.pointer(),
        DIM_STATIONS.pointer(required=False),
        DIM_TIME.pointer(required=False),
        Field("duration_minutes", BIGINT, required=False),
        Field("total_rentals_count", BIGINT),
        Field("total_rentals_duration", BIGINT, required=False),
        Field("total_rentals_price", MONEY_TOTAL, required=False),
        Field("rental_id", BIGINT),
        Field("source_phone", TEXT),
        Field("start_year", INT),
        Field("load_run", INT),
    ),
    generated_key=True,
    partition_by="start_year",
)

FACT_MAINTENANCE = Table(
    "fact_maintenance",
    (
        Field("fact_id", BIGINT),
        DIM_BIKES.pointer(required=False),
        DIM_STATIONS.pointer(required=False),
        DIM_TIME.pointer(),
        Field("duration_days", INT, required=False),
        Field("total_bikes_in_maintenance", BIGINT),
        Field("total_maintenance_cost", MONEY_TOTAL),
        Field("total_maintenance_duration", BIGINT, required=False),
        Field("maintenance_id", BIGINT),
        Field("start_year", INT),
        Field("load_run", INT),
    ),
    generated_key=True,
    partition_by="start_year",
)

# The streaming rental fact table. It is keyed on the source id and stores per-ride prices, so rows never go stale.
FACT_RIDES = Table(
    "fact_rides",
    (
        Field("rental_id", BIGINT),
        *FACT_RENTALS.foreign_keys,
        FACT_RENTALS["duration_minutes"],
        Field("total_price", MONEY, required=False),
    ),
    partition_by=id_block_partition_expr("rental_id"),
)

FACT_PAYMENTS = Table(
    "fact_payments",
    (
        Field("payment_id", BIGINT),
        DIM_USERS.pointer(required=False),
        DIM_BIKES.pointer(required=False),
        DIM_STATIONS.pointer(required=False),
        DIM_TIME.pointer(),
        Field("amount", MONEY),
        Field("payment_method", TEXT),
        Field("rental_id", BIGINT),
        Field("payment_year", INT),
    ),
    partition_by="payment_year",
)

DIMENSIONS = (DIM_USERS, DIM_BIKE_TYPES, DIM_BIKES, DIM_STATIONS, DIM_TIME)
FACTS = (FACT_RENTALS, FACT_MAINTENANCE)
WAREHOUSE_TABLES = DIMENSIONS + FACTS
OPTIONAL_FACTS = (FACT_RIDES, FACT_PAYMENTS)

# The lineage column that links each fact row to its source event.
SOURCE_ID_COLUMNS = {FACT_RENTALS: "rental_id", FACT_MAINTENANCE: "maintenance_id"}
