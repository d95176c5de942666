"""An optional third fact table with one row per payment, linked to the dimensions of the payment's rental.

Its amounts are additive, unlike the lifetime totals in the rental fact table.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date, year

from spokehouse.functions.dates import FRIDAY_SATURDAY
from spokehouse.functions.text import normalize_text
from spokehouse.model.warehouse import (
    DIM_BIKES,
    DIM_STATIONS,
    DIM_TIME,
    DIM_USERS,
    DIMENSIONS,
    FACT_PAYMENTS,
)
from spokehouse.operators.hot_keys import HotKeys
from spokehouse.operators.joins import filter_missing_keys, lookup, semi_join_batch
from spokehouse.plans.dimensions import stage_calendar, with_surrogate_keys
from spokehouse.sources.store import Store

RIDE_DIMENSIONS = (DIM_STATIONS, DIM_BIKES, DIM_USERS)


def load_payment_facts(
    warehouse: Store,
    payments: DataFrame,
    rentals: DataFrame,
    weekend: Collection[str] = FRIDAY_SATURDAY,
) -> int:
    """Append a fact row for each new payment id and return the number added. Run this after a refresh.

    Payment dates are added to the time dimension first. An unknown rental, user, bike or station results in null
    surrogate keys, so the fact table always sums to the total of all payments.
    """
    warehouse.create(*DIMENSIONS, FACT_PAYMENTS)
    dated_payments = payments.withColumn("date", to_date("payment_time"))
    warehouse.publish(stage_calendar(warehouse, dated_payments, weekend))

    new_payments = filter_missing_keys(
        dated_payments, warehouse.read(FACT_PAYMENTS), "payment_id"
    ).withColumns(
        {
            "payment_method": normalize_text("payment_method"),
            "payment_year": year("date"),
        }
    )
    matched_rentals = semi_join_batch(rentals, new_payments, "rental_id")
    rental_hot_keys = HotKeys(
        rentals,
        "rental_id",
        [dimension.natural_key[0] for dimension in RIDE_DIMENSIONS],
    )
    keyed_rentals = with_surrogate_keys(
        matched_rentals, warehouse, *RIDE_DIMENSIONS, hot=rental_hot_keys
    )
    rental_keys = keyed_rentals.select(
        "rental_id", *(dimension.key for dimension in RIDE_DIMENSIONS)
    )
    payment_hot_keys = HotKeys(dated_payments, "payment_id")
    facts = lookup(
        with_surrogate_keys(new_payments, warehouse, DIM_TIME, hot=payment_hot_keys),
        rental_keys,
        ["rental_id"],
        hot=payment_hot_keys,
    )
    return warehouse.append(FACT_PAYMENTS, facts)
