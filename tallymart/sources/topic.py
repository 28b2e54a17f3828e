"""Streaming message sources. Each returns ``partition_no``, ``offset_no``, ``received_at`` and ``message``."""

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymart.schemas import MESSAGE_COLUMNS, TIME, to_ddl
from tallymart.sources.files import NO_FILE_AGE_LIMIT_OPTIONS, Folder

BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


class MessageSource(Protocol):
    def read_messages(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame of all messages, starting from the earliest available."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic source. Requires the ``spark-sql-kafka-0-10`` package on the classpath.

    Setting ``user`` enables SCRAM-SHA-512 authentication over TLS; ``ca_file`` is a PEM file of trusted root CAs.
    ``max_batch_messages`` limits the micro-batch size so that a backlog does not overload the cluster.
    """

    brokers: str
    topic: str
    user: str | None = None
    password: str = field(default="", repr=False)
    ca_file: str | None = None
    max_batch_messages: int = 100_000_000

    def options(self) -> dict[str, str]:
        options = {
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "maxOffsetsPerTrigger": str(self.max_batch_messages),
            "kafka.bootstrap.servers": self.brokers,
        }
        if self.ca_file:
            options["kafka.security.protocol"] = "SSL"
            options["kafka.ssl.truststore.type"] = "PEM"
            options["kafka.ssl.truststore.location"] = self.ca_file
        if self.user:
            options["kafka.security.protocol"] = "SASL_SSL"
            options["kafka.sasl.mechanism"] = "SCRAM-SHA-512"
            options["kafka.sasl.jaas.config"] = (
                "org.apache.kafka.common.security.scram.ScramLoginModule required "
                f"username={_quote_jaas_value(self.user)} password={_quote_jaas_value(self.password)};"
            )
        return options

    def read_messages(self, spark: SparkSession) -> DataFrame:
        # minPartitions splits large Kafka partitions into offset ranges that are read in parallel.
        reader = spark.readStream.format("kafka").option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        return from_kafka_records(reader.options(**self.options()).load())


@dataclass(frozen=True)
class ArchivedTopic:
    """Messages archived as Parquet, either in a single file or in a directory that may receive new files.

    A backlog is read in micro-batches of ``max_batch_files`` files; by default, batch size scales with core count.
    """

    path: str
    max_batch_files: int | None = None

    def read_messages(self, spark: SparkSession) -> DataFrame:
        parallelism = spark.sparkContext.defaultParallelism
        archive = Folder(spark, self.path)
        reader = spark.readStream.schema(to_ddl(MESSAGE_COLUMNS)).options(
            **NO_FILE_AGE_LIMIT_OPTIONS
        )
        if self.max_batch_files:
            reader = reader.option("maxFilesPerTrigger", self.max_batch_files)
        else:
            reader = reader.option(
                "maxBytesPerTrigger", parallelism * BATCH_BYTES_PER_CORE
            )
        if not archive.is_file():
            return reader.parquet(self.path)
        # A file stream requires a directory or glob path, so wrap the file name in braces to make it a glob.
        parent, separator, file_name = self.path.rpartition("/")
        messages_df = reader.parquet(f"{parent}{separator}{{{file_name}}}")
        return (
            messages_df.repartition(parallelism, "offset_no")
            if archive.is_small_file()
            else messages_df
        )


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Rename and decode the columns of Spark's Kafka source. Values are UTF-8; keys are not used."""
    return kafka_df.select(
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("offset_no"),
        col("timestamp").cast(TIME).alias("received_at"),
        col("value").cast("string").alias("message"),
    )


def _quote_jaas_value(value: str) -> str:
    return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'
