"""A dataset is a directory with a Parquet snapshot, ``<name>.parquet``, of each feed and warehouse table.

A warehouse location can also be used for the tables it contains, so reports can run on live data.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymart.functions.times import Days, day_of, is_in_days
from tallymart.schemas import (
    MART_COLUMNS,
    MESSAGE_COLUMNS,
    RATE_COLUMNS,
    RATES,
    RAW_COLUMNS,
    RECORD_KINDS,
    TIME,
    TRANSACTION_COLUMNS,
    TRANSACTIONS,
    RecordKind,
    to_ddl,
)
from tallymart.sources.files import Folder
from tallymart.sources.topic import ArchivedTopic

_LINE_COLUMNS = {"line_no": "bigint", "line_text": "string"}

SNAPSHOTS = {
    "staging_transactions": TRANSACTION_COLUMNS,
    "staging_currencies": RATE_COLUMNS,
    "topic_messages": MESSAGE_COLUMNS,
    "raw_transactions": RAW_COLUMNS,
    "raw_currencies": RAW_COLUMNS,
    "transaction_csv_lines": {"file_no": "bigint", **_LINE_COLUMNS},
    "rate_csv_lines": _LINE_COLUMNS,
    "archive_transactions": TRANSACTION_COLUMNS,
    "archive_currencies": RATE_COLUMNS,
    "archive_global_metrics": MART_COLUMNS,
    "erasure_requests": {
        "request_id": "bigint",
        "account_number": "bigint",
        "requested_at": TIME,
    },
}


@dataclass(frozen=True)
class Dataset:
    """Read-only access to snapshots with explicit schemas. Each snapshot is a single file or a directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        table_path = f"{str(self.folder).rstrip('/')}/{name}"
        return (
            table_path
            if Folder(self.spark, table_path).exists()
            else f"{table_path}.parquet"
        )

    def read(self, name: str) -> DataFrame:
        return (
            self.spark.read.schema(to_ddl(SNAPSHOTS[name]))
            .parquet(self.path(name))
            .select(*SNAPSHOTS[name])
        )

    def read_staging(self, kind: RecordKind, days: Days | None = None) -> DataFrame:
        df = self.read(f"staging_{kind.name}")
        return (
            df if days is None else df.filter(is_in_days(day_of("date_update"), days))
        )

    def read_for_parsing(self, name: str, partition_key: str) -> DataFrame:
        """Like ``read``, but repartition a small file: a few MB of Parquet hold enough JSON to parse in parallel."""
        df = self.read(name)
        if Folder(self.spark, self.path(name)).is_small_file():
            return df.repartition(
                self.spark.sparkContext.defaultParallelism, partition_key
            )
        return df

    def raw(self, kind: RecordKind) -> DataFrame:
        return self.read_for_parsing(f"raw_{kind.name}", "id")

    @property
    def transactions(self) -> DataFrame:
        return self.read_staging(TRANSACTIONS)

    @property
    def rates(self) -> DataFrame:
        return self.read_staging(RATES)

    @property
    def raw_layer(self) -> dict[RecordKind, DataFrame]:
        return {kind: self.raw(kind) for kind in RECORD_KINDS}

    @property
    def messages(self) -> DataFrame:
        return self.read_for_parsing("topic_messages", "offset_no")

    @property
    def topic(self) -> ArchivedTopic:
        """The messages as a source for streaming jobs."""
        return ArchivedTopic(self.path("topic_messages"))

    @property
    def transaction_lines(self) -> DataFrame:
        return self.read("transaction_csv_lines")

    @property
    def rate_lines(self) -> DataFrame:
        """The CSV lines of the rate history. There is only one file, so ``file_no`` is 0."""
        # A literal would be constant-folded, leaving the join to the file header without a join key.
        return self.read("rate_csv_lines").withColumn("file_no", col("line_no") * 0)
