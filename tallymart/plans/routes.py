"""End-to-end pipelines from a source to the mart, for a single run date or a backfill.

Every stage is idempotent, so a failed call can simply be retried. Load any given day through only
one pipeline: the daily loads overwrite rows appended by the direct stream.
"""

from tallymart.functions.times import Day
from tallymart.plans.csv_load import csv_to_staging
from tallymart.plans.mart import refresh_global_metrics
from tallymart.plans.raw_load import RawLayer, raw_to_staging
from tallymart.plans.reports import LoadReport
from tallymart.schemas import REPORTING_CURRENCY
from tallymart.sources.topic import MessageSource
from tallymart.sources.warehouse import Layers, Warehouse
from tallymart.streaming.ingest import stream_to_raw, stream_to_staging
from tallymart.streaming.runner import StreamSettings


def backfill_from_raw(
    warehouse: Layers,
    start_date: Day,
    end_date: Day | None = None,
    target: int = REPORTING_CURRENCY,
    raw: RawLayer | None = None,
) -> LoadReport:
    """Backfill staging and the mart from the raw layer. Loading a range is equivalent to loading each day in turn."""
    staging_report = raw_to_staging(warehouse, start_date, end_date, raw)
    return staging_report | refresh_global_metrics(
        warehouse, start_date, end_date, target
    )


def backfill_from_csv(
    warehouse: Warehouse,
    folder: str,
    start_date: Day,
    end_date: Day | None = None,
    target: int = REPORTING_CURRENCY,
) -> LoadReport:
    """Backfill staging and the mart from the CSV export. Loading a range is equivalent to loading each day in turn."""
    staging_report = csv_to_staging(
        warehouse, folder, start_date, end_date
    ).rows_per_day
    return staging_report | refresh_global_metrics(
        warehouse, start_date, end_date, target
    )


def run_main_pipeline(
    warehouse: Warehouse,
    source: MessageSource,
    checkpoint: str,
    start_date: Day,
    end_date: Day | None = None,
    target: int = REPORTING_CURRENCY,
) -> LoadReport:
    """Ingest the topic's unread messages into the raw layer, then load staging and the mart for the run dates."""
    stream_to_raw(
        warehouse, source, StreamSettings(checkpoint, drain=True)
    ).awaitTermination()
    return backfill_from_raw(warehouse, start_date, end_date, target)


def run_direct_pipeline(
    warehouse: Warehouse,
    source: MessageSource,
    checkpoint: str,
    start_date: Day,
    end_date: Day | None = None,
    target: int = REPORTING_CURRENCY,
) -> LoadReport:
    """Append the topic's unread messages directly to staging, then refresh the mart for the run dates."""
    stream_to_staging(
        warehouse, source, StreamSettings(checkpoint, drain=True)
    ).awaitTermination()
    return refresh_global_metrics(warehouse, start_date, end_date, target)
