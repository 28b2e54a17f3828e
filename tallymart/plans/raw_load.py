"""Daily load from the raw layer to staging, with quarantine and replay of invalid records."""

from collections.abc import Mapping
from contextlib import ExitStack
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, localtimestamp

from tallymart.functions.times import Day, day_range
from tallymart.operators.frames import union_all
from tallymart.operators.raw_records import (
    assign_raw_id,
    validate_raw,
    select_raw_rejects,
    prefilter_by_day,
)
from tallymart.operators.records import select_valid_records, clear_valid_source_text
from tallymart.operators.repairs import repair_raw
from tallymart.plans.reports import LoadReport, replace_and_report
from tallymart.runtime import cached, materialize, run_concurrently
from tallymart.schemas import RECORD_KINDS, RecordKind
from tallymart.sources.tables import REPLAY_OF, Table
from tallymart.sources.warehouse import RAW_QUARANTINE, Layers, Warehouse

RawLayer = Mapping[RecordKind, DataFrame]


def raw_to_staging(
    warehouse: Layers,
    start_date: Day,
    end_date: Day | None = None,
    raw: RawLayer | None = None,
) -> LoadReport:
    """Overwrite ``start_date`` through ``end_date`` in both staging tables with the valid raw records.

    ``raw`` defaults to the warehouse's raw tables, which are read and parsed once regardless of the range.
    Run dates without records are cleared. Invalid records for the run dates, and records without a valid
    date, are quarantined.
    """
    days = day_range(start_date, end_date)
    raw = raw or {kind: warehouse.raw(kind).read_stored() for kind in RECORD_KINDS}
    with ExitStack() as stack:
        validated_dfs = {
            kind: stack.enter_context(
                cached(validate_for_load(prefilter_by_day(df, kind, days), kind))
            )
            for kind, df in raw.items()
        }
        load_jobs = [
            partial(
                replace_and_report,
                warehouse.staging(kind),
                select_valid_records(df, kind),
                days,
            )
            for kind, df in validated_dfs.items()
        ]
        reports = run_concurrently(warehouse.spark, *load_jobs)
        set_aside(warehouse, validated_dfs)
    return {
        table_name: counts
        for report in reports
        for table_name, counts in report.items()
    }


def quarantine_raw(warehouse: Warehouse, raw: RawLayer | None = None) -> None:
    """Scan the entire raw layer and quarantine invalid records for later repair."""
    raw_layer = raw or warehouse.read_raw_layer()
    set_aside(
        warehouse, {kind: validate_raw(df, kind) for kind, df in raw_layer.items()}
    )


def replay_quarantine(warehouse: Warehouse) -> DataFrame:
    """Repair quarantined records where possible, append them to the raw layer and return them.

    Each repaired record stores the original id in ``replay_of``, which makes replays idempotent. Its new id is
    negative and lower than all existing ids, so it cannot collide with stream-assigned ids. It reaches the
    mart with the next load for its date or the next incremental run.
    """
    quarantine_df = warehouse.table(RAW_QUARANTINE).read()

    def replay_table(kind: RecordKind, table: Table) -> DataFrame:
        raw_df = table.read_stored()
        rejects_df = quarantine_df.filter(col("source_table") == table.spec.name)
        pending_df = rejects_df.join(
            raw_df.select(col(REPLAY_OF).alias("id")), "id", "left_anti"
        )
        repaired_df = materialize(repair_raw(pending_df, kind))
        min_id = (
            raw_df.select("id")
            .union(rejects_df.select("id"))
            .agg(least(F.min("id"), lit(0)))
            .first()[0]
        )
        n_tasks = warehouse.spark.sparkContext.defaultParallelism
        with_ids_df = assign_raw_id(
            repaired_df.withColumnRenamed("id", REPLAY_OF), 1 - min_id, n_tasks
        )
        metadata_columns = {
            "id": -col("id"),
            "object_type": lit(kind.object_type),
            "loaded_at": localtimestamp(),
        }
        table.append_unshuffled(with_ids_df.withColumns(metadata_columns))
        return repaired_df.select(lit(table.spec.name).alias("source_table"), "*")

    replay_jobs = [
        partial(replay_table, kind, warehouse.raw(kind)) for kind in RECORD_KINDS
    ]
    return union_all(run_concurrently(warehouse.spark, *replay_jobs))


def validate_for_load(raw_df: DataFrame, kind: RecordKind) -> DataFrame:
    """Run ``validate_raw``, keeping only the data that a load needs to cache."""
    return clear_valid_source_text(
        validate_raw(raw_df.select("id", "raw_json", "loaded_at"), kind), "raw_json"
    )


def set_aside(
    warehouse: Layers, checked: RawLayer, only_among: Column | None = None
) -> None:
    """Append the invalid records in ``checked`` to the quarantine table, skipping existing entries."""
    rejects_df = union_all(select_raw_rejects(df, kind) for kind, df in checked.items())
    warehouse.table(RAW_QUARANTINE).append_absent(rejects_df, only_among)
