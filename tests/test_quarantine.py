from decimal import Decimal

from spokehouse.model.operational import (
    BIKE_CHANGES,
    BIKE_TYPES,
    BIKES,
    OPERATIONAL_TABLES,
    PAYMENTS,
    RENTALS,
    STATIONS,
    USER_CHANGES,
    USERS,
)
from spokehouse.plans.inventory import key_integrity_stats
from spokehouse.plans.quarantine import (
    add_late_parents,
    list_quarantined_rows,
    load_or_quarantine,
    quarantine_of,
    release_quarantined,
)
from spokehouse.queries.common import read_warehouse_inputs, read
from spokehouse.sources.store import Store
from tests.building import NOON, make_bike, make_df, make_rental, collect_sorted, user
from tests.failing import stopping_at


def test_quarantine_and_release_cascade_to_child_rows(spark, store):
    exports = {
        USERS: [user("1")],
        STATIONS: [("Quay", "1 Row", 5)],
        BIKES: [make_bike(1)],
        RENTALS: [make_rental(1), make_rental(2, phone="2")],
        PAYMENTS: [(n, n, Decimal(5), NOON, "card") for n in (1, 2)],
    }
    load_or_quarantine(
        store, {table: make_df(spark, table, *rows) for table, rows in exports.items()}
    )
    blocked_by_user = [("payments", 2, "held_parent"), ("rentals", 2, "missing_parent")]
    blocked_by_bike_type = [
        ("bikes", 1, "missing_parent"),
        ("payments", 1, "held_parent"),
        ("rentals", 1, "held_parent"),
    ]
    assert collect_sorted(list_quarantined_rows(store, exports)) == sorted(
        blocked_by_user + blocked_by_bike_type
    )

    store.append(BIKE_TYPES, make_df(spark, BIKE_TYPES, ("City", Decimal(6))))
    with stopping_at("publish", PAYMENTS):
        release_quarantined(store)
    store = Store(spark, store.location)
    release_quarantined(store)
    assert collect_sorted(
        list_quarantined_rows(store)
    ) == blocked_by_user and collect_sorted(store.read(RENTALS)) == [make_rental(1)]


def test_every_row_is_loaded_or_quarantined_and_rerun_is_idempotent(
    spark, store, odd_exports
):
    exports = read_warehouse_inputs(spark, odd_exports, *OPERATIONAL_TABLES)
    load_or_quarantine(store, exports)
    for table, change_log in ((USERS, USER_CHANGES), (BIKES, BIKE_CHANGES)):
        assert add_late_parents(store, table, *read(spark, odd_exports, change_log)) > 0
    release_quarantined(store)
    assert not any(
        row.dangling_rows
        for row in key_integrity_stats(store, OPERATIONAL_TABLES).collect()
    )
    for table in (RENTALS, PAYMENTS):
        quarantined_df = store.read(quarantine_of(table)).drop("reason")
        assert collect_sorted(
            store.read(table).union(quarantined_df)
        ) == collect_sorted(exports[table])

    folders_before = [store.folders(table) for table in store.tables()]
    load_or_quarantine(store, exports)
    release_quarantined(store)
    assert [store.folders(table) for table in store.tables()] == folders_before
