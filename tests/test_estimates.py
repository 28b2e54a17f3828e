"""Test sketches and samples against exact results, and models against held-out data."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, when

from tallymart.functions.times import day_range
from tallymart.models import anomalies, blocking, forecast, segments
from tallymart.operators import sketches
from tallymart.operators.staging_audit import sample_operations
from tallymart.queries import audits, estimates
from tallymart.sources.dataset import Dataset
from tests.builders import bag, connect_duckdb, transaction, transactions

PAYMENTS_SUBQUERY = "(FROM staging_transactions WHERE status = 'done' AND account_number_from > 0 AND account_number_to > 0)"


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_active_accounts_are_within_five_percent(spark, data_dir):
    exact = (
        connect_duckdb(data_dir)
        .sql(
            f"""SELECT grain, CASE WHEN grain <> 'all' THEN date_trunc(grain, date_update)::DATE END AS start,
                   grouping(currency_code) = 1, currency_code, count(*), count(DISTINCT account_number_from)
            FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain FROM {PAYMENTS_SUBQUERY})
            WHERE date_update IS NOT NULL
            GROUP BY grain, start, ROLLUP (currency_code)"""
        )
        .fetchall()
    )
    estimated = {
        row[:-1]: row[-1]
        for row in estimates.approx_active_accounts(spark, data_dir).collect()
    }
    assert estimated == pytest.approx(
        {row[:-1]: row[-1] for row in exact}, rel=0.05, abs=2
    )


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    groups = connect_duckdb(data_dir).sql(
        f"SELECT (currency_code, transaction_type), list(amount) FROM {PAYMENTS_SUBQUERY} WHERE amount IS NOT NULL GROUP BY 1"
    )
    amounts_by_group = {key: np.array(amounts) for key, amounts in groups.fetchall()}
    result = estimates.approx_amount_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.n_rows for row in result} == {
        key: len(amounts) for key, amounts in amounts_by_group.items()
    }
    for row in result:
        amounts = amounts_by_group[row[:2]]
        for name, quantile in sketches.QUANTILES.items():
            assert row[name] in amounts
            assert (amounts < row[name]).mean() <= quantile + 0.005
            assert (amounts <= row[name]).mean() >= quantile - 0.005


def test_quantiles_preserve_amounts_beyond_double_precision(spark):
    assert (
        sketches.amount_quantiles(transactions(spark, transaction(amount=2**62 + 1)))
        .first()
        .p50
        == 2**62 + 1
    )


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    result = estimates.approx_heavy_accounts(spark, data_dir).collect()
    for side, column in (
        ("sender", "account_number_from"),
        ("receiver", "account_number_to"),
    ):
        query = f"SELECT {column} AS account, count(*) FROM staging_transactions WHERE account NOT NULL GROUP BY 1"
        counts = dict(connect_duckdb(data_dir).sql(query).fetchall())
        total = sum(counts.values())
        heavy_hitters = {row.account_number: row for row in result if row.side == side}
        assert {
            account for account, count in counts.items() if count >= 0.005 * total
        } <= set(heavy_hitters)
        for account, row in heavy_hitters.items():
            assert counts[account] >= 0.004 * total
            assert (row.approx_rows, row.side_rows) == (
                pytest.approx(counts[account], abs=0.001 * total),
                total,
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    sender = when(bucket < 5, -1).when(bucket < 8, -2).otherwise(col("id"))
    df = spark.range(400_000).select(
        sender.alias("account_number_from"), col("id").alias("account_number_to")
    )
    assert sketches.heavy_accounts(df).collect() == [
        ("sender", -1, pytest.approx(2000, abs=400), 400_000)
    ]


def test_audit_sample_is_complete_and_unbiased(spark, data_dir):
    strata = connect_duckdb(data_dir).sql(
        f"""SELECT (date_update, currency_code), list(DISTINCT operation_id) FROM {PAYMENTS_SUBQUERY}
            WHERE date_update IS NOT NULL AND operation_id <> '' GROUP BY 1"""
    )
    ids_by_stratum = {key: sorted(ids) for key, ids in strata.fetchall()}
    sample = audits.audit_sample(spark, data_dir).collect()
    draws = [
        (*key, draw, len(ids))
        for key, ids in ids_by_stratum.items()
        for draw in range(1, min(len(ids), 20) + 1)
    ]
    assert bag((*row[:3], row.stratum_size) for row in sample) == bag(draws)
    assert max(Counter((*row[:2], row.operation_id) for row in sample).values()) == 1
    relative_ranks = [
        (ids_by_stratum[row[:2]].index(row.operation_id) + 0.5) / row.stratum_size
        for row in sample
    ]
    assert np.mean(relative_ranks) == pytest.approx(0.5, abs=0.05)


def test_audit_sample_ignores_input_order_and_duplicates(spark, sample_dir):
    df = Dataset(spark, sample_dir).transactions
    assert bag(sample_operations(df.union(df).repartition(5))) == bag(
        sample_operations(df)
    )
    assert bag(sample_operations(df, seed=1)) != bag(sample_operations(df))


@pytest.mark.parametrize("sample", ["sample_dir", "large_sample_dir"])
def test_blocking_model_auc_and_calibration_on_holdout(spark, request, sample):
    scored_pdf = estimates.blocked_operation_model(
        spark, request.getfixturevalue(sample)
    ).toPandas()
    n_blocked = scored_pdf.is_blocked.sum()
    n_done = (~scored_pdf.is_blocked).sum()
    rank_sum = scored_pdf.score.rank()[scored_pdf.is_blocked].sum()
    roc_auc = (rank_sum - n_blocked * (n_blocked + 1) / 2) / n_blocked / n_done
    assert scored_pdf.operation_id.is_unique
    assert roc_auc >= 0.78
    assert scored_pdf.score.mean() == pytest.approx(
        scored_pdf.is_blocked.mean(), abs=0.03
    )


def test_blocking_scores_are_deterministic_without_label_leakage(
    spark, awkward_dir, tmp_path
):
    df = Dataset(spark, awkward_dir).transactions
    unseen_row = transaction(
        operation_id="new", currency_code=None, country="unseen", amount=None
    )
    extended_df = df.unionByName(transactions(spark, unseen_row))
    flipped_labels_df = extended_df.replace(
        {"done": "blocked", "blocked": "done"}, subset=["status"]
    )
    scores = []
    for name, train_df, test_df in (
        ("as is", df, extended_df),
        ("shuffled", df.repartition(5), flipped_labels_df),
    ):
        blocking.train(blocking.get_labeled_operations(train_df), str(tmp_path / name))
        scored_df = blocking.score(
            blocking.get_labeled_operations(test_df), str(tmp_path / name)
        )
        scores.append(dict(scored_df.select("operation_id", "score").collect()))
    assert scores[0] == scores[1]
    assert all(0 <= score <= 1 for score in scores[0].values())


def test_forecast_outperforms_four_week_mean_baseline(spark, large_sample_dir):
    means = connect_duckdb(large_sample_dir).sql(
        f"""SELECT currency_code, count(*) / 28 FROM {PAYMENTS_SUBQUERY}
            WHERE date_update BETWEEN '2022-10-03' AND '2022-10-30' GROUP BY 1"""
    )
    baseline = dict(means.fetchall())
    result = estimates.daily_volume_forecast(spark, large_sample_dir).collect()
    error = sum(abs(row.forecast - row.actual) for row in result)
    assert error <= 0.6 * sum(
        abs(baseline[row.currency_from] - row.actual) for row in result
    )


def test_forecast_learns_weekly_seasonality_without_lookahead(spark):
    training_days = day_range("2022-10-10", "2022-10-30")
    seasonal_rows = [
        transaction(transaction_dt=str(day))
        for day in training_days
        for _ in range(day.weekday())
    ]
    inactive_row = transaction(currency_code=430, transaction_dt="1970-01-01")
    future_rows = [
        transaction(currency_code=code, transaction_dt="2022-10-31")
        for code in (410, 410, 440)
    ]
    result = forecast.forecast_week(
        transactions(spark, *seasonal_rows, inactive_row, *future_rows), "2022-10-31"
    )
    forecast_days = day_range("2022-10-31", "2022-11-06")
    expected = [
        (410, day, 2 * (day.weekday() == 0), day.weekday()) for day in forecast_days
    ]
    expected += [(430, day, 0, 0) for day in forecast_days]
    assert bag(result) == bag(expected)


def test_forecast_uses_full_history_and_downweights_older_weeks(spark):
    mondays = day_range("2022-07-11", "2022-10-30")[::7]
    codes = [430] * 4 + [440] * 4 + [410] * 8
    history = [
        transaction(currency_code=code, transaction_dt=str(day))
        for code, day in zip(codes, mondays)
    ]
    result = forecast.forecast_week(transactions(spark, *history * 15), "2022-10-31")
    assert bag(result.where("forecast > 0"), "currency_from", "forecast") == bag(
        [(430, 1), (440, 2), (410, 12)]
    )


def test_segments_are_compact_and_converged(spark, data_dir):
    result = (
        estimates.account_segments(spark, data_dir)
        .toPandas()
        .sort_values("account_number")
    )
    expected = connect_duckdb(data_dir).sql(
        f"""SELECT account_number_from, ln(count(*)), ln(count(DISTINCT account_number_to)), avg(ln(1 + abs(amount))),
                   avg((hour(transaction_dt) < 6)::INTEGER)
            FROM {PAYMENTS_SUBQUERY} WHERE amount IS NOT NULL AND transaction_dt IS NOT NULL GROUP BY 1 ORDER BY 1"""
    )
    np.testing.assert_allclose(
        result.drop(columns="segment"), expected.fetchall(), rtol=1e-9
    )

    points = result[segments.FEATURES] / result[segments.FEATURES].std()
    centroids = points.groupby(result.segment).mean()
    distances = ((points.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.log_rows.is_monotonic_increasing
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert (
        distances[range(len(points)), result.segment].sum()
        <= 0.6 * ((points - points.mean()) ** 2).values.sum()
    )


def test_segments_ignore_input_order(spark, sample_dir):
    df = Dataset(spark, sample_dir).transactions
    expected, actual = (
        segments.segment_senders(input_df) for input_df in (df, df.repartition(7))
    )
    assert bag(expected, "account_number", "segment") == bag(
        actual, "account_number", "segment"
    )


@pytest.mark.parametrize(
    "amounts, expected", [([5], [0]), ([5, 5], [0, 0]), ([5, 5, 900], [0, 0, 1])]
)
def test_segments_handle_fewer_distinct_points_than_clusters(spark, amounts, expected):
    rows = (
        transaction(account_number_from=sender, amount=amount)
        for sender, amount in enumerate(amounts, 1)
    )
    result = segments.segment_senders(transactions(spark, *rows)).orderBy(
        "account_number"
    )
    assert [row.segment for row in result.collect()] == expected


def test_injected_anomalies_rank_highest_with_expected_reason(spark):
    rng = random.Random(3)
    normal_rows = [
        transaction(
            operation_id=f"{sender}-{day}",
            account_number_from=sender,
            account_number_to=100 + sender,
            amount=rng.randint(90, 110) * 10 ** (sender % 3),
            transaction_dt=f"{day} {3 if sender == 9 else 13:02}:00",
        )
        for sender in range(1, 10)
        for day in day_range("2022-09-01", "2022-10-30")
    ]
    defaults = {
        "account_number_from": 3,
        "account_number_to": 103,
        "transaction_dt": "2022-10-31 13:00",
    }
    anomaly_cases = {
        "amount": {"amount": 10_000},
        "hour": {"transaction_dt": "2022-10-31 03:00"},
        "receiver": {"account_number_to": 101},
    }
    injected = [
        transaction(**defaults | overrides, operation_id=reason)
        for reason, overrides in anomaly_cases.items()
    ]
    scored_df = anomalies.score_payments(
        transactions(spark, *normal_rows, *injected, *injected)
    )
    assert scored_df.dropna().count() == len(normal_rows) + 3
    top_anomalies = scored_df.orderBy(desc("anomaly_score")).limit(3)
    assert bag(top_anomalies, "operation_id", "main_reason") == bag(
        (reason, reason) for reason in anomaly_cases
    )


def test_large_amount_outlier_scores_higher_than_small_outlier(spark):
    amounts = [1000] * 20 + [0, 100_000]
    rows = (
        transaction(operation_id=str(i), amount=amount)
        for i, amount in enumerate(amounts)
    )
    scores = dict(
        anomalies.score_payments(transactions(spark, *rows))
        .select("amount", "anomaly_score")
        .collect()
    )
    assert scores[1000] < scores[0] < scores[100_000]


def test_every_complete_payment_gets_a_finite_score(spark, awkward_dir):
    scores = [
        row.anomaly_score
        for row in estimates.transaction_anomaly_scores(spark, awkward_dir).collect()
    ]
    distinct_payments = connect_duckdb(awkward_dir).sql(
        f"""SELECT DISTINCT operation_id, account_number_from, account_number_to, currency_code, amount, transaction_dt
            FROM {PAYMENTS_SUBQUERY} WHERE operation_id <> ''"""
    )
    assert len(scores) == len(distinct_payments.df().dropna())
    assert np.isfinite(scores).all() and min(scores) >= 0
