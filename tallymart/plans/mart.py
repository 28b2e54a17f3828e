"""Refresh the mart from staging."""

from collections.abc import Collection
from datetime import date

from tallymart.functions.times import Day, day_range
from tallymart.operators.metrics import global_metrics
from tallymart.plans.reports import LoadReport, replace_and_report
from tallymart.runtime import materialize
from tallymart.schemas import RATES, REPORTING_CURRENCY, TRANSACTIONS
from tallymart.sources.dataset import Dataset
from tallymart.sources.warehouse import Layers


def refresh_global_metrics(
    warehouse: Layers,
    start_date: Day,
    end_date: Day | None = None,
    target: int = REPORTING_CURRENCY,
    staging: Dataset | None = None,
) -> LoadReport:
    """Refresh the mart from ``start_date`` through ``end_date``, with turnover in the ``target`` currency.

    Reads the warehouse's staging tables unless a ``staging`` snapshot is given.
    """
    return refresh_days(warehouse, day_range(start_date, end_date), target, staging)


def refresh_days(
    warehouse: Layers,
    days: Collection[date],
    target: int = REPORTING_CURRENCY,
    staging: Dataset | None = None,
) -> LoadReport:
    """Refresh the mart for an arbitrary set of days. See ``refresh_global_metrics``.

    The new rows are materialized before the write, so a failed computation (for example, a total that
    overflows its column) leaves the existing rows intact. Days without payments are cleared.
    """
    source = staging or warehouse
    metrics_df = global_metrics(
        source.read_staging(TRANSACTIONS, days),
        source.read_staging(RATES, days),
        target,
    )
    return replace_and_report(warehouse.mart, materialize(metrics_df), days)
