"""Row count reporting and logging for load jobs."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from tallymart.functions.times import Days
from tallymart.sources.tables import Table

log = logging.getLogger(__name__)

RowsPerDay = dict[date | None, int]
LoadReport = dict[str, RowsPerDay]


def replace_and_report(table: Table, rows: DataFrame, days: Days) -> LoadReport:
    """Overwrite ``days`` in ``table``, then log and return the row count for each day."""
    counts = table.replace_days(rows, days)
    for day, count in counts.items():
        log.info("%s: %d rows for %s", table.spec.name, count, day)
    return {table.spec.name: counts}
