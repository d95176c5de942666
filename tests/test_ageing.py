from datetime import date, datetime
from decimal import Decimal

from spokehouse.analytics.revenue import age_receivables
from spokehouse.model.operational import PAYMENTS, RENTALS
from tests.building import make_df, make_rental, collect_sorted


def test_prepayments_and_refunds_apply_from_payment_month(spark):
    amounts = {
        datetime(2023, 12, 1): 2,
        datetime(2024, 6, 30): 3,
        datetime(2024, 12, 31): -1,
        datetime(2025, 1, 1): 1,
    }
    payments_df = make_df(
        spark,
        PAYMENTS,
        *(
            (0, 1, Decimal(amount), paid_at, "card")
            for paid_at, amount in amounts.items()
        )
    )
    receivables_df = age_receivables(
        make_df(spark, RENTALS, make_rental(1)), payments_df, 2024
    )
    expected = [
        (date(2024, 4, 30), 0, 3),
        (date(2024, 5, 31), 1, 3),
        (date(2024, 12, 31), 8, 1),
    ]
    assert collect_sorted(receivables_df, "month_end", "age_months", "owed") == expected
