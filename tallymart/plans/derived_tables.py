"""Tables derived from staging for downstream jobs and analysts."""

from pyspark.sql import DataFrame

from tallymart.operators.operations import status_history
from tallymart.operators.rates import rate_calendar
from tallymart.operators.sketches import daily_sender_sketches
from tallymart.schemas import RATE_TYPE, TIME
from tallymart.sources.tables import Table, TableSpec
from tallymart.sources.warehouse import Warehouse

RATE_CALENDAR = TableSpec(
    "rate_calendar",
    {
        "currency_code": "int",
        "currency_code_with": "int",
        "rate_date": "date",
        "rate": RATE_TYPE,
        "quoted_at": TIME,
        "age_days": "int",
    },
    sort_keys=("rate_date",),
)
STATUS_HISTORY = TableSpec(
    "operation_status_history",
    {
        "operation_id": "string",
        "version_no": "int",
        "status": "string",
        "valid_from": TIME,
        "valid_to": TIME,
    },
    sort_keys=("operation_id",),
)
SENDER_SKETCHES = TableSpec(
    "sender_sketches",
    {
        "date_update": "date",
        "currency_code": "int",
        "n_rows": "bigint",
        "senders": "binary",
    },
    day_column="date_update",
)


def write_rate_calendar(warehouse: Warehouse, rates: DataFrame) -> Table:
    """Rebuild ``rate_calendar``: one rate per currency pair and day, without gaps."""
    table = warehouse.table(RATE_CALENDAR)
    table.overwrite(rate_calendar(rates))
    return table


def write_status_history(warehouse: Warehouse, transactions: DataFrame) -> Table:
    """Rebuild ``operation_status_history``, which tells each operation's status at any moment."""
    table = warehouse.table(STATUS_HISTORY)
    table.overwrite(status_history(transactions), keep_tasks=True)
    return table


def write_sender_sketches(warehouse: Warehouse, transactions: DataFrame) -> Table:
    """Overwrite the ``sender_sketches`` partitions covered by ``transactions``, which must contain complete days."""
    table = warehouse.table(SENDER_SKETCHES)
    table.overwrite_days(daily_sender_sketches(transactions))
    return table
