"""Tests for the mart's metrics, checked against hand-computed values, and for its refresh."""

from decimal import Decimal

import pytest

from tallymart.operators.metrics import global_metrics
from tallymart.plans.mart import refresh_global_metrics
from tallymart.runtime import session_settings
from tallymart.schemas import MART_COLUMNS, RATES, TRANSACTIONS
from tests.builders import (
    OCT_1,
    OCT_2,
    OCT_3,
    bag,
    data_files,
    rate,
    rates,
    transaction,
    transactions,
)


def test_global_metrics_match_hand_computed_values(spark):
    rates_df = rates(
        spark,
        rate("2022-10-01", 410, 420, "0.905"),
        rate("2022-10-01", 410, 430, "9"),
        rate("2022-10-01", 430, 420, "2"),
        rate("2022-10-01 12:00", 430, 420, "3"),
        rate("2022-10-01", 440, 420, None),
    )
    transactions_df = transactions(
        spark,
        transaction(amount=100),
        transaction(amount=-20),
        transaction(amount=1, account_number_from=2),
        transaction(status="queued"),
        transaction(account_number_from=-1),
        transaction(account_number_to=0),
        transaction(account_number_from=None),
        transaction(currency_code=420, amount=50),
        transaction(currency_code=420, amount=50),
        transaction(
            currency_code=420, amount=7, operation_id=None, account_number_from=4
        ),
        transaction(currency_code=430, amount=10),
        transaction(currency_code=440, amount=40),
        transaction(currency_code=450, amount=None),
        transaction(currency_code=None, amount=5),
        transaction(transaction_dt="2022-10-02"),
    )
    mart_df = global_metrics(transactions_df, rates_df)
    assert mart_df.dtypes == list(MART_COLUMNS.items())
    assert bag(mart_df) == bag(
        [
            (OCT_1, 410, Decimal("73.31"), 3, Decimal("1.5"), 2),
            (OCT_1, 420, Decimal(107), 2, Decimal(1), 2),
            (OCT_1, 430, Decimal(50), 2, Decimal(2), 1),
            (OCT_1, 440, Decimal(40), 1, Decimal(1), 1),
            (OCT_1, 450, None, 1, Decimal(1), 1),
            (OCT_1, None, Decimal(5), 1, Decimal(1), 1),
            (OCT_2, 410, Decimal(100), 1, Decimal(1), 1),
        ]
    )


def test_sums_beyond_64_bits_stay_exact(spark):
    max_long = 2**63 - 1
    transactions_df = transactions(
        spark,
        *(
            transaction(amount=amount)
            for amount in (max_long, max_long, -max_long, -max_long, 3)
        )
    )
    assert (
        global_metrics(transactions_df.coalesce(1), rates(spark)).first().amount_total
        == 3
    )


@pytest.fixture
def refreshed(spark, warehouse):
    """Return a warehouse with one payment on each of three days and the mart refreshed for those days."""
    days = (OCT_1, OCT_2, OCT_3)
    warehouse.staging(TRANSACTIONS).append(
        transactions(spark, *(transaction(transaction_dt=str(day)) for day in days))
    )
    warehouse.staging(RATES).append(rates(spark, rate("2022-10-01", 410, 430, "9")))
    assert refresh_global_metrics(warehouse, OCT_1, OCT_3) == {
        "global_metrics": dict.fromkeys(days, 1)
    }
    return warehouse


def test_refresh_is_idempotent_and_rewrites_only_target_partition(refreshed):
    rows_before = bag(refreshed.mart.read())
    files_before = data_files(refreshed.mart)
    refresh_global_metrics(refreshed, OCT_2)
    assert bag(refreshed.mart.read()) == rows_before
    assert {
        file.split("/")[0] for file in files_before - data_files(refreshed.mart)
    } == {"date_update=2022-10-02"}


def test_empty_result_clears_partition(spark, refreshed):
    refreshed.staging(TRANSACTIONS).replace_days(transactions(spark), [OCT_2])
    assert refresh_global_metrics(refreshed, OCT_2) == {"global_metrics": {OCT_2: 0}}
    assert bag(refreshed.mart.read(), "date_update") == bag([(OCT_1,), (OCT_3,)])


def test_refresh_converts_to_custom_reporting_currency(refreshed):
    refresh_global_metrics(refreshed, OCT_1, target=430)
    assert bag(refreshed.mart.read([OCT_1]), "amount_total") == bag([(900,)])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_total_overflow_raises_and_preserves_existing_rows(spark, refreshed, ansi):
    rows_before = bag(refreshed.mart.read())
    refreshed.staging(TRANSACTIONS).append(
        transactions(spark, transaction(amount=10**16))
    )
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        Exception, match="too large"
    ):
        refresh_global_metrics(refreshed, OCT_1, OCT_3)
    assert bag(refreshed.mart.read()) == rows_before
