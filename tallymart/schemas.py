"""Schemas for the two record types that the warehouse loads: transactions and exchange rates."""

from dataclasses import dataclass

REPORTING_CURRENCY = 420

TEXT_TYPE = "string"
TIME = "timestamp_ntz"
RATE_TYPE = "decimal(18,6)"


@dataclass(frozen=True)
class Field:
    """A record field and its staging column type. For strings, ``max_length`` is measured in code points."""

    name: str
    data_type: str
    max_length: int | None = None


@dataclass(frozen=True)
class RecordKind:
    """The schema of a record type, shared by JSON messages and CSV files.

    ``object_type`` identifies the record type in messages. ``time_field`` determines the business
    date. The direct streaming load rejects messages that are missing any of the ``key_fields``.
    """

    name: str
    object_type: str
    fields: tuple[Field, ...]
    time_field: str
    key_fields: tuple[str, ...]

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def column_types(self) -> dict[str, str]:
        return {field.name: field.data_type for field in self.fields}


TRANSACTIONS = RecordKind(
    name="transactions",
    object_type="TRANSACTION",
    fields=(
        Field("operation_id", TEXT_TYPE, 36),
        Field("account_number_from", "bigint"),
        Field("account_number_to", "bigint"),
        Field("currency_code", "int"),
        Field("country", TEXT_TYPE, 50),
        Field("status", TEXT_TYPE, 20),
        Field("transaction_type", TEXT_TYPE, 30),
        Field("amount", "bigint"),
        Field("transaction_dt", TIME),
    ),
    time_field="transaction_dt",
    key_fields=("operation_id",),
)

RATES = RecordKind(
    name="currencies",
    object_type="CURRENCY",
    fields=(
        Field("date_update", TIME),
        Field("currency_code", "int"),
        Field("currency_code_with", "int"),
        Field("currency_with_div", RATE_TYPE),
    ),
    time_field="date_update",
    key_fields=("currency_code", "currency_code_with"),
)

RECORD_KINDS = (TRANSACTIONS, RATES)

MESSAGE_COLUMNS = {
    "partition_no": "bigint",
    "offset_no": "bigint",
    "received_at": TIME,
    "message": TEXT_TYPE,
}
RAW_COLUMNS = {
    "id": "bigint",
    "raw_json": TEXT_TYPE,
    "object_type": TEXT_TYPE,
    "loaded_at": TIME,
}
TRANSACTION_COLUMNS = {**TRANSACTIONS.column_types, "date_update": "date"}
RATE_COLUMNS = RATES.column_types
MART_COLUMNS = {
    "date_update": "date",
    "currency_from": "int",
    "amount_total": "decimal(18,2)",
    "cnt_transactions": "bigint",
    "avg_transactions_per_account": "decimal(18,4)",
    "cnt_accounts_make_transactions": "bigint",
}


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string for ``CREATE TABLE`` and Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
