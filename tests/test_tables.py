"""Tests for creating, writing and rewriting warehouse tables."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallymart.plans.imports import import_snapshots
from tallymart.plans.maintenance import compact, dedupe_staging
from tallymart.plans.operation_state import (
    OPERATION_STATE,
    merge_status_reports,
    state_after_merge,
)
from tallymart.queries import turnover
from tallymart.runtime import session_settings
from tallymart.schemas import RATES, TRANSACTIONS
from tallymart.sources.dataset import Dataset
from tallymart.sources.tables import Table, TableSpec
from tallymart.sources.upserts import UpsertSpec
from tallymart.sources.warehouse import LAYERS, STAGING, Warehouse, create_layers
from tests.builders import (
    OCT_1,
    OCT_2,
    InjectedFailure,
    assert_matches_sql,
    bag,
    data_files,
    fail_once,
    make_dataframe,
    make_raw_rows,
    transaction,
    transactions,
)

SMALL_FILE_BYTES = 50_000


def make_three_day_transactions(spark):
    timestamps = ("2022-10-01 10:00", "2022-10-02", None)
    return transactions(spark, *(transaction(transaction_dt=ts) for ts in timestamps))


def test_create_layers_applies_schemas_and_preserves_data_unless_reset(
    spark, tmp_path, awkward_dir
):
    location = tmp_path / "it's a warehouse"
    import_snapshots(create_layers(spark, location), Dataset(spark, awkward_dir))
    reopened_warehouse = create_layers(spark, location)
    assert bag(reopened_warehouse.read_staging(TRANSACTIONS)) == bag(
        Dataset(spark, awkward_dir).transactions
    )

    reset_warehouse = create_layers(spark, location, reset=True)
    for spec in LAYERS:
        assert reset_warehouse.table(spec).read().dtypes == list(spec.columns.items())
        assert reset_warehouse.table(spec).read().isEmpty()
    assert (
        Warehouse(spark, location, "attached_after_reset")
        .read_staging(TRANSACTIONS)
        .isEmpty()
    )


def test_new_database_registers_existing_table_files(spark, warehouse):
    warehouse.staging(TRANSACTIONS).append(make_three_day_transactions(spark))
    warehouse.staging(TRANSACTIONS).replace_days(transactions(spark), [OCT_2])
    table = Warehouse(spark, warehouse.location, "attached_later").staging(TRANSACTIONS)
    assert table.days() == {OCT_1, None}
    assert spark.sql("SELECT * FROM attached_later.staging_transactions").count() == 2


def test_database_name_cannot_be_reused_for_another_location(spark, tmp_path):
    Warehouse(spark, tmp_path / "first place", "taken")
    Warehouse(spark, tmp_path / "first place", "taken")
    with pytest.raises(ValueError, match="another location"):
        Warehouse(spark, tmp_path / "second place", "taken")


def test_temporary_files_from_aborted_write_are_not_committed(spark, warehouse):
    table = warehouse.staging(TRANSACTIONS)
    task_output_path = (
        f"{table.folder.path}/_temporary/0/task_202210010000_0001_m_000000"
    )
    transactions(spark, transaction(amount=-1)).write.partitionBy(
        "date_update"
    ).parquet(task_output_path)
    table.append(transactions(spark, transaction()))
    assert bag(table.read(), "amount") == bag([(100,)])


def test_reports_run_on_a_warehouse_location(spark, warehouse, awkward_dir):
    import_snapshots(warehouse, Dataset(spark, awkward_dir), clustered=True)
    assert_matches_sql(
        turnover.global_metrics(spark, warehouse.location),
        "global_metrics",
        awkward_dir,
    )


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_overwrites_ignore_session_partition_overwrite_mode(spark, warehouse, mode):
    table = warehouse.staging(TRANSACTIONS)
    with session_settings(spark, {"spark.sql.sources.partitionOverwriteMode": mode}):
        table.append(make_three_day_transactions(spark))
        replacement_df = transactions(
            spark,
            transaction(amount=5),
            transaction(amount=6, transaction_dt="2022-10-02"),
        )
        assert table.replace_days(replacement_df, [OCT_1, None]) == {OCT_1: 1, None: 0}
        assert bag(table.read(), "date_update", "amount") == bag(
            [(OCT_1, 5), (OCT_2, 100)]
        )
        table.clear()
        assert table.read().isEmpty()


def test_resuming_partial_load_preserves_duplicates(spark, warehouse):
    table = warehouse.staging(TRANSACTIONS)
    row = transaction()
    table.append(transactions(spark, row), "another load")
    table.append(transactions(spark, row), "this load")
    assert (
        table.not_yet_written(transactions(spark, row, row, row), "this load").count()
        == 2
    )


@pytest.mark.parametrize("kind", [TRANSACTIONS, RATES], ids=lambda kind: kind.name)
def test_clustered_files_are_sorted_and_colocate_keys(
    spark, warehouse, sample_dir, kind
):
    dataset = Dataset(spark, sample_dir)
    spec = STAGING[kind]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        import_snapshots(warehouse, dataset, [spec], clustered=True)
    table = warehouse.table(spec)
    assert bag(table.read()) == bag(dataset.read_staging(kind))
    assert len(data_files(table)) > len(table.days()) or kind is RATES

    files_by_key = defaultdict(set)
    for file in data_files(table):
        rows = (
            pq.ParquetFile(Path(table.folder.path.removeprefix("file:"), file))
            .read()
            .to_pylist()
        )
        sort_values = [
            [(row.get(key) is not None, row.get(key)) for key in spec.sort_keys]
            for row in rows
        ]
        assert sort_values == sorted(sort_values)
        for row in rows:
            files_by_key[(file.split("/")[0], *map(row.get, spec.spread_keys))].add(
                file
            )
    assert max(map(len, files_by_key.values())) == 1


@pytest.fixture
def fragmented(spark, warehouse) -> Table:
    """Return a raw table with many files in the 1 October and null partitions, and one file for 2 October."""
    table = warehouse.raw(TRANSACTIONS)
    rows = make_raw_rows(["a", "a", None] * 10) + make_raw_rows(
        ["b"] * 10, loaded_at=None, first_id=100
    )
    table.append_unshuffled(
        make_dataframe(spark, "raw_transactions", rows).repartition(6), "a load"
    )
    table.append(
        make_dataframe(
            spark,
            "raw_transactions",
            make_raw_rows(["c"], loaded_at="2022-10-02", first_id=200),
        )
    )
    return table


def count_files_per_partition(table: Table) -> set[int]:
    return set(Counter(file.split("/")[0] for file in data_files(table)).values())


@pytest.mark.parametrize(
    "target_bytes", [1 << 27, 3000], ids=["one pass", "several passes"]
)
def test_compaction_preserves_rows_and_skips_single_file_partitions(
    fragmented, target_bytes
):
    rows_before = bag(fragmented.read_stored())
    skipped_files = {file for file in data_files(fragmented) if "10-02" in file}
    compact(fragmented, target_bytes=target_bytes)
    assert bag(fragmented.read_stored()) == rows_before
    assert count_files_per_partition(fragmented) == {1}
    assert skipped_files < data_files(fragmented)


def test_compaction_only_rewrites_partitions_before_cutoff(fragmented):
    files_before = data_files(fragmented)
    compact(fragmented, before=OCT_1)
    assert data_files(fragmented) == files_before
    compact(fragmented, before=OCT_2)
    assert {file.split("/")[0] for file in files_before - data_files(fragmented)} == {
        "load_day=2022-10-01"
    }


def add_large_file(spark, table: Table) -> set[str]:
    files_before = data_files(table)
    table.append(
        make_dataframe(
            spark,
            "raw_transactions",
            make_raw_rows(
                [random.Random(1).randbytes(SMALL_FILE_BYTES).hex()], first_id=400
            ),
        )
    )
    return data_files(table) - files_before


def test_compaction_skips_large_files(spark, fragmented):
    [large_file] = add_large_file(spark, fragmented)
    path = Path(fragmented.folder.path.removeprefix("file:"), large_file)
    rows_before = bag(fragmented.read())
    stat_before = path.stat()
    compact(fragmented, small_bytes=SMALL_FILE_BYTES)
    assert (path.stat().st_ino, path.stat().st_mtime_ns) == (
        stat_before.st_ino,
        stat_before.st_mtime_ns,
    )
    assert (bag(fragmented.read()), count_files_per_partition(fragmented)) == (
        rows_before,
        {1, 2},
    )


@pytest.mark.parametrize(
    "method, table_name, after_writing",
    [
        ("append_unshuffled", "raw_transactions_superseded", False),
        ("empty_day", "raw_transactions", False),
        ("empty_day", "raw_transactions", True),
        ("clear", "raw_transactions_superseded", False),
    ],
    ids=["before the commit", "before the swap", "during the swap", "after the swap"],
)
def test_interrupted_compaction_recovers_without_data_loss(
    spark, fragmented, monkeypatch, method, table_name, after_writing
):
    large_files = add_large_file(spark, fragmented)
    rows_before = bag(fragmented.read())
    fail_once(monkeypatch, method, table_name, after_writing)
    with pytest.raises(InjectedFailure):
        compact(fragmented, small_bytes=SMALL_FILE_BYTES)
    appended_df = make_dataframe(
        spark, "raw_transactions", make_raw_rows(["d"], first_id=300)
    )
    fragmented.append(appended_df)

    compact(fragmented, small_bytes=SMALL_FILE_BYTES)
    assert bag(fragmented.read()) == rows_before + bag(appended_df)
    assert large_files < data_files(fragmented) and len(data_files(fragmented)) == 4


def test_dedupe_interrupted_during_swap_recovers_without_data_loss(
    spark, warehouse, monkeypatch
):
    table = warehouse.staging(TRANSACTIONS)
    table.append(
        make_three_day_transactions(spark).union(make_three_day_transactions(spark))
    )
    fail_once(monkeypatch, "overwrite_days", "staging_transactions")
    with pytest.raises(InjectedFailure):
        dedupe_staging(warehouse)
    table.empty_day(OCT_1)
    dedupe_staging(warehouse)
    assert (
        bag(table.read()) == bag(make_three_day_transactions(spark))
        and not table.was_interrupted()
    )


def test_dedupe_staging_removes_duplicates_in_place(spark, warehouse):
    table = warehouse.staging(TRANSACTIONS)
    for load_id in ("first", "replay", "second replay"):
        table.append(make_three_day_transactions(spark), load_id)
    assert dedupe_staging(warehouse, OCT_1) == {OCT_1: 2}
    assert dedupe_staging(warehouse) == {OCT_1: 0, OCT_2: 2, None: 2}
    assert dedupe_staging(warehouse) == {OCT_1: 0, OCT_2: 0, None: 0}
    assert bag(table.read()) == bag(make_three_day_transactions(spark))


def test_upserts_deletions_replays_and_compaction(spark, warehouse, monkeypatch):
    table = warehouse.upsert_table(
        UpsertSpec(TableSpec("notes", {"key": "string", "note": "string"}), ("key",))
    )
    changes_by_version = [
        [("a", "old", False), ("b", "old", False), (None, "old", False)],
        [("a", None, False), ("b", None, True)],
        [(None, "new", False)],
    ]
    for version in (0, 1, 2, 2):
        table.upsert(
            spark.createDataFrame(
                changes_by_version[version],
                "key string, note string, is_deleted boolean",
            ),
            version,
        )
    for _ in range(2):
        assert bag(table.read()) == bag([("a", None), (None, "new")])
        assert bag(spark.table(f"{warehouse.database}.notes")) == bag(table.read())
        assert bag(table.read(before=2)) == bag([("a", None), (None, "old")])
        table.compact()
    assert table.entries().count() == 3

    fail_once(monkeypatch, "overwrite", "notes_log")
    with pytest.raises(InjectedFailure):
        table.compact()
    table.log.clear()
    assert (table.last_version(), bag(table.read())) == (
        2,
        bag([("a", None), (None, "new")]),
    )


def test_merge_status_reports_is_idempotent(spark, warehouse):
    merge_status_reports(
        warehouse,
        transactions(
            spark, transaction(status="queued"), transaction(operation_id="b")
        ),
    )
    reports_df = transactions(
        spark,
        transaction(transaction_dt="2022-10-01 10:00:01"),
        transaction(operation_id="b", status="blocked"),
        transaction(operation_id="c"),
    )
    state_df = state_after_merge(warehouse, merge_status_reports(warehouse, reports_df))
    assert bag(state_df, "operation_id", "status", "action") == bag(
        [("a1", "done", "updated"), ("b", "done", "kept"), ("c", "done", "inserted")]
    )
    entries_before = bag(warehouse.upsert_table(OPERATION_STATE).entries())
    merge_status_reports(warehouse, reports_df)
    assert bag(warehouse.upsert_table(OPERATION_STATE).entries()) == entries_before
