"""Test the data quality reports on small inputs against hand-computed results."""

from decimal import Decimal

from tallymart.operators.load_audit import duplicates_per_load_hour
from tallymart.operators.operations import find_conflicting_reports, net_of_reversals
from tallymart.operators.rate_audit import rate_spikes
from tallymart.operators.staging_audit import spelling_variants
from tallymart.schemas import RATES, TRANSACTIONS
from tests.builders import (
    OCT_1,
    OCT_2,
    parse_timestamp,
    bag,
    make_dataframe,
    rate,
    rates,
    make_raw_rows,
    transaction,
    transactions,
)


def test_rate_spikes_compares_complete_quotes_to_valid_closing_rates(spark):
    closing_rates = [
        rate(f"2022-10-0{day}", 410, 420, value)
        for day, value in [(1, "1"), (2, "50"), (3, "0.9")]
    ]
    quotes = [
        rate("2022-10-04", 410, 420, value)
        for value in ("1", "0.01", "0.01", "0.8", None)
    ]
    quotes += [rate("2022-10-05", 410, 420, "0"), rate("2022-10-06", 410, 420, "-1")]
    quotes += [
        rate("2022-10-07 09:00", 410, 420, "1.21"),
        rate("2022-10-07", 430, 420, "100"),
    ]
    alerts = [
        ("2022-10-04", "0.01"),
        ("2022-10-05", "0"),
        ("2022-10-06", "-1"),
        ("2022-10-07 09:00", "1.21"),
    ]
    expected = [
        (410, 420, parse_timestamp(time), Decimal(value), 1, float(value))
        for time, value in alerts
    ]
    assert bag(rate_spikes(rates(spark, *closing_rates, *quotes))) == bag(expected)


def test_duplicates_per_load_hour_counts_every_row(spark):
    rows = make_raw_rows(["a", "a", "b", None, None], "2022-10-01 10:59:59")
    rows += make_raw_rows(["a", "c", None], "2022-10-01 11:00", 10) + make_raw_rows(
        ["c", "d"], None, 20
    )
    raw_dfs = {
        TRANSACTIONS: make_dataframe(spark, "raw_transactions", rows),
        RATES: make_dataframe(spark, "raw_currencies", rows[5:6]),
    }
    assert bag(duplicates_per_load_hour(raw_dfs)) == bag(
        [
            ("raw_transactions", parse_timestamp("2022-10-01 10:00"), 5, 1),
            ("raw_transactions", parse_timestamp("2022-10-01 11:00"), 3, 1),
            ("raw_transactions", None, 2, 1),
            ("raw_currencies", parse_timestamp("2022-10-01 11:00"), 1, 0),
        ]
    )


def test_reversal_applies_only_at_or_after_first_completion(spark):
    status_events = [
        ("kept", "done", 100, "2022-10-01"),
        ("kept", "done", 999, "2022-10-02"),
        ("undone", "done", 20, "2022-10-01"),
        ("undone", "reversed", 20, "2022-10-09"),
        ("redone", "reversed", 3, "2022-10-01"),
        ("redone", "done", 3, "2022-10-02"),
        ("never done", "reversed", 7, "2022-10-02"),
    ]
    rows = (
        transaction(operation_id=i, status=s, amount=a, transaction_dt=t)
        for i, s, a, t in status_events
    )
    expected = [(OCT_1, 410, 2, 1, 120, 100), (OCT_2, 410, 1, 0, 3, 3)]
    assert bag(net_of_reversals(transactions(spark, *rows))) == bag(expected)


def test_conflict_detection_flags_differing_values_and_ignores_nulls(spark):
    df = transactions(
        spark,
        transaction(status="queued"),
        transaction(amount=70, account_number_to=9),
        transaction(operation_id="agreed"),
        transaction(operation_id="agreed", amount=None, country="elsewhere"),
        *(transaction(operation_id=None, amount=amount) for amount in (1, 2)),
    )
    assert bag(find_conflicting_reports(df)) == bag(
        [("a1", "account_number_to,amount", 2, 1, 70, 100)]
    )


def test_spelling_variants_map_to_most_frequent_spelling(spark):
    countries = ["Perú"] * 3 + [
        "Peru\N{COMBINING ACUTE ACCENT}",
        "PERÚ ",
        "PERÚ ",
        "Peru",
        None,
    ]
    df = transactions(
        spark,
        *(transaction(country=country) for country in countries),
        transaction(status="Done"),
    )
    assert bag(spelling_variants(df)) == bag(
        [
            ("country", countries[3], 1, "Perú"),
            ("country", countries[4], 2, "Perú"),
            ("status", "Done", 1, "done"),
        ]
    )
