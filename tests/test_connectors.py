"""Test Kafka connector options and record conversion. All credentials are dummy values."""

import pytest

from tallymart.schemas import MESSAGE_COLUMNS
from tallymart.sources.topic import KafkaTopic, from_kafka_records
from tests.builders import parse_timestamp, bag, rate, rates, transaction, transactions


def test_kafka_reads_from_earliest_offset_and_tolerates_data_loss():
    options = KafkaTopic("broker.invalid:9092", "payments").options()
    assert (options["startingOffsets"], options["failOnDataLoss"]) == (
        "earliest",
        "false",
    )
    assert "kafka.security.protocol" not in options


def test_kafka_password_is_escaped_and_omitted_from_repr():
    topic = KafkaTopic(
        "broker.invalid:9092",
        "payments",
        user="someone",
        password='made"up',
        ca_file="roots.pem",
    )
    options = topic.options()
    assert (options["kafka.security.protocol"], options["kafka.sasl.mechanism"]) == (
        "SASL_SSL",
        "SCRAM-SHA-512",
    )
    assert options["kafka.sasl.jaas.config"].endswith(
        'username="someone" password="made\\"up";'
    )
    assert options["kafka.ssl.truststore.location"] == "roots.pem"
    assert "made" not in repr(topic)


def test_converts_kafka_records_to_message_schema(spark):
    records = spark.sql(
        "SELECT 3 AS partition, 7L AS offset, TIMESTAMP '2022-10-01' AS timestamp, encode('é', 'UTF-8') AS value"
    )
    messages = from_kafka_records(records)
    assert messages.dtypes == list(MESSAGE_COLUMNS.items())
    assert bag(messages) == bag([(3, 7, parse_timestamp("2022-10-01"), "é")])
