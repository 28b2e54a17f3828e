"""Erase account records from the warehouse."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_extract_all,
    transform,
    when,
)

from tallymart.functions.times import Days
from tallymart.operators.payments import RECEIVER, SENDER
from tallymart.plans.csv_load import CSV_QUARANTINE
from tallymart.plans.mart import refresh_days
from tallymart.plans.reports import RowsPerDay
from tallymart.runtime import broadcast_if_small, materialize
from tallymart.schemas import REPORTING_CURRENCY, TRANSACTIONS
from tallymart.sources.file_swap import finish_swap
from tallymart.sources.tables import Table
from tallymart.sources.warehouse import (
    DEAD_LETTERS,
    RAW_QUARANTINE,
    REJECTED_LINES,
    Warehouse,
)

# Match account numbers in messages (possibly malformed JSON) and candidate account numbers in headerless CSV lines.
_ACCOUNT_FIELD_PATTERN = rf"""(?:{SENDER}|{RECEIVER})['":+\s]*+([0-9]+)"""
_NUMERIC_CELL_PATTERN = r"""(?<![^,])["+ ]*+([0-9]++)[" ]*+(?![^,])"""

# A row's account numbers: either a variable-length array column or a tuple of column names.
_Parties = Column | tuple[str, ...]


class _MatchResult(NamedTuple):
    """The affected ``days``, the retained row count for every day, and the ``parties`` of the rows to delete."""

    days: Days
    n_kept: RowsPerDay
    parties: DataFrame


def erase_accounts(
    warehouse: Warehouse, requests: DataFrame | int, target: int = REPORTING_CURRENCY
) -> None:
    """Delete all transactions for a single account, or for each positive ``account_number`` in ``requests``.

    Rows are deleted from staging, the raw layer and the rejected-input tables, and the affected mart days are
    restated. Only affected partitions are rewritten. A rerun completes an interrupted erasure and is otherwise
    a no-op. Tables derived from staging or maintained by other streams must be rebuilt separately.
    """
    if isinstance(requests, int):
        requests = warehouse.spark.range(1).select(
            lit(requests).cast("bigint").alias("account_number")
        )
    accounts = broadcast_if_small(
        requests.select("account_number").filter(col("account_number") > 0).distinct()
    )

    def refresh_mart(days: Days) -> None:
        refresh_days(warehouse, set(days) - {None}, target)

    _purge(
        warehouse.raw(TRANSACTIONS),
        _extract_numbers("raw_json", _ACCOUNT_FIELD_PATTERN),
        accounts,
    )
    _purge(
        warehouse.table(RAW_QUARANTINE),
        _extract_numbers("raw_json", _ACCOUNT_FIELD_PATTERN),
        accounts,
    )
    _purge(
        warehouse.table(DEAD_LETTERS),
        _extract_numbers("message", _ACCOUNT_FIELD_PATTERN),
        accounts,
    )
    for spec in (REJECTED_LINES, CSV_QUARANTINE):
        _purge(
            warehouse.table(spec),
            _extract_numbers("line_text", _NUMERIC_CELL_PATTERN),
            accounts,
        )
    _purge(warehouse.staging(TRANSACTIONS), (SENDER, RECEIVER), accounts, refresh_mart)


def _extract_numbers(column_name: str, pattern: str) -> Column:
    return transform(
        regexp_extract_all(column_name, lit(pattern), 1),
        lambda digits: digits.try_cast("bigint"),
    )


def _purge(
    table: Table,
    parties: _Parties,
    accounts: DataFrame,
    on_rewrite: Callable[[Days], None] = lambda _: None,
) -> None:
    """Delete rows whose ``parties`` include any of ``accounts`` by rewriting the affected partitions.

    ``on_rewrite`` is called with those days before the rewrite is marked complete, so a retry also repeats it.
    """
    finish_swap(table)
    needs_recovery = table.was_interrupted() and not table.safety_table().is_empty()
    if not table.has_files() and not needs_recovery:
        return
    day_column = table.spec.day_column
    matches = _find_account_matches(table.read_stored(), day_column, parties, accounts)
    days = matches.days
    if not days and not needs_recovery:
        return

    with table.rewriting(days if day_column else None) as df:
        if needs_recovery:
            # Some recovered rows are already missing from the table, so rescan and rewrite all recovered days.
            matches = _find_account_matches(df, day_column, parties, accounts)
            days = list(matches.n_kept)
        retained_df = _exclude_accounts(df, parties, accounts, matches)
        if day_column:
            table.replace_days(retained_df, days, matches.n_kept)
            on_rewrite(days)
        else:
            table.overwrite(retained_df)


def _find_account_matches(
    df: DataFrame, day_column: str | None, parties: _Parties, accounts: DataFrame
) -> _MatchResult:
    """Find rows that reference any of ``accounts`` and count the remaining rows in a single pass."""
    day = col(day_column) if day_column else lit(None).cast("date")
    parties_array = parties if isinstance(parties, Column) else array(*parties)
    position_counts_df = (
        df.select(day.alias("day"), parties_array.alias("parties"))
        .select("*", posexplode_outer("parties").alias("place", "party"))
        .join(accounts, col("party") == col("account_number"), "left")
        .groupBy(
            "day",
            when(isnotnull("account_number"), col("parties")).alias("parties"),
            "place",
        )
        .count()
    )
    # Count each row at its first array position only. A row can match at several positions but is deleted once.
    n_rows = F.sum(when(col("place") > 0, 0).otherwise(col("count"))).alias("n_rows")
    n_erased = F.max(when(isnull("parties"), 0).otherwise(col("count"))).alias(
        "n_erased"
    )
    counts_df = materialize(
        position_counts_df.groupBy("day", "parties").agg(n_rows, n_erased)
    )
    daily_counts = counts_df.groupBy("day").sum("n_rows", "n_erased").collect()
    return _MatchResult(
        days=[day for day, _, erased in daily_counts if erased],
        n_kept={day: total - erased for day, total, erased in daily_counts},
        parties=counts_df.select("parties").dropna(),
    )


def _exclude_accounts(
    df: DataFrame, parties: _Parties, accounts: DataFrame, matches: _MatchResult
) -> DataFrame:
    """Return the rows that reference none of ``accounts``.

    Named columns are anti-joined directly with ``accounts``, which avoids a shuffle if it is broadcast.
    """
    if isinstance(parties, Column):
        return df.withColumn("parties", parties).join(
            matches.parties, "parties", "left_anti"
        )
    for party_column in parties:
        df = df.join(accounts.toDF(party_column), party_column, "left_anti")
    return df
