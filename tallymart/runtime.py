"""Spark runtime utilities: shared scratch space, durable intermediate results and size-checked broadcasts."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# Estimated size in a broadcast hash table: overhead per row, and bytes per numeric or short string column.
ENTRY_BYTES = 32
COLUMN_BYTES = 16

# Spark's limit on the number of buckets per table.
MAX_BUCKETS = 100_000

Result = TypeVar("Result")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which every machine of the cluster can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallymart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


class Workspace:
    """Manages a job's intermediate Parquet tables in the shared directory.

    Parquet files give Spark accurate size statistics. A checkpoint inherits a size estimate instead, whose
    digit count grows exponentially in iterative self-joins until query planning stalls.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: dict[DataFrame, str] = {}

    def store(
        self,
        rows: DataFrame,
        bucket_by: str | None = None,
        options: dict[str, str] | None = None,
    ) -> DataFrame:
        """Write ``rows`` to a new table and clean up the shuffle files created by the write.

        With ``bucket_by``, later joins and aggregations on that column avoid shuffling the table.
        """
        spark = self._spark
        path = new_scratch_path(self._spark, "step")
        writer = rows.write.format("parquet").options(path=path, **options or {})
        with session_settings(
            spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
        ):
            if bucket_by is None:
                writer.save()
                table = spark.read.schema(rows.schema).parquet(path)
            else:
                table_name = f"step_{uuid.uuid4().hex}"
                writer.bucketBy(
                    min(shuffle_partitions(spark), MAX_BUCKETS), bucket_by
                ).saveAsTable(table_name)
                table = spark.table(table_name)
                # The DataFrame has resolved the files and bucket spec, so the catalog entry can be dropped.
                spark.sql(f"DROP TABLE {table_name}")
        self._paths[table] = path
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables stored by this workspace. They must not be read afterwards."""
        for table in tables:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop(table))
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                path, True
            )

    def supersede(self, table: DataFrame, rows: DataFrame) -> DataFrame:
        """Store ``rows``, which may be derived from ``table``, and then release ``table``."""
        new_table = self.store(rows)
        self.release(table)
        return new_table


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(
    lookup: DataFrame, n_rows: int, row_bytes: int | None = None
) -> bool:
    """Check whether ``n_rows`` of ``lookup`` fit the broadcast limit. Pass ``row_bytes`` for arrays or long strings."""
    row_bytes = row_bytes or COLUMN_BYTES * len(lookup.columns)
    return n_rows * (ENTRY_BYTES + row_bytes) <= MAX_BROADCAST_BYTES


def broadcast_if_small(lookup: DataFrame, row_bytes: int | None = None) -> DataFrame:
    """Materialize and count the lookup side of a join with a large table, and broadcast it if it fits.

    A larger lookup falls back to a shuffle join. Because it is materialized, its shuffle feeds the join
    directly, which is the plan shape adaptive query execution needs to split skewed partitions on the other side.
    """
    lookup = materialize(lookup)
    return broadcast_if_fits(lookup, lookup.count(), row_bytes)


def broadcast_if_fits(
    lookup: DataFrame, n_rows: int, row_bytes: int | None = None
) -> DataFrame:
    """Broadcast ``lookup`` if it fits the size limit, given an upper bound of ``n_rows`` on its row count."""
    return broadcast(lookup) if fits_broadcast(lookup, n_rows, row_bytes) else lookup


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    # Columnar compression costs as much as parsing did, which is not worth it for a cache read only twice.
    with session_settings(
        rows.sparkSession, {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply SQL settings for the duration of the ``with`` block, then restore the previous values."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so that a small job does not leave the cluster idle.

    Waits for all actions to finish before returning their results or raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
