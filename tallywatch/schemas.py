"""Explicit schemas for every record the library reads. Schema inference is never used."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
DOUBLE = DoubleType()
LONG = LongType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def columns_of_type(schema: StructType, data_type: DataType) -> list[str]:
    """Return the names of the columns with the given data type."""
    return [field.name for field in schema if field.dataType == data_type]


@dataclass(frozen=True)
class Entity:
    """A bank record type with its own topic and landing table.

    `core_columns` is the subset selected by consumers that do not need the full record.
    """

    name: str
    table: str
    schema: StructType
    message_key: str
    core_columns: tuple[str, ...]

    @property
    def id_column(self) -> str:
        return self.schema.names[0]

    @property
    def plural(self) -> str:
        return f"{self.name}s"

    def fields(self, *names: str) -> StructType:
        """Return the schema of the named columns, or the full schema if none are given."""
        return StructType([self.schema[name] for name in names or self.schema.names])


CUSTOMER = Entity(
    name="customer",
    table="bank_customers",
    schema=build_schema(
        customer_id=STRING,
        name=STRING,
        email=STRING,
        phone=STRING,
        address=STRING,
        dob=STRING,
        created_at=STRING,
    ),
    message_key="customer_id",
    core_columns=("customer_id", "name", "email"),
)

# `balance` is the account's initial balance, not its current balance.
ACCOUNT = Entity(
    name="account",
    table="bank_accounts",
    schema=build_schema(
        account_id=STRING,
        customer_id=STRING,
        account_type=STRING,
        account_number=STRING,
        created_at=STRING,
        balance=DOUBLE,
    ),
    message_key="account_id",
    core_columns=("account_id", "customer_id", "balance"),
)

TRANSACTION = Entity(
    name="transaction",
    table="bank_transactions",
    schema=build_schema(
        transaction_id=STRING,
        account_id=STRING,
        account_type=STRING,
        timestamp=STRING,
        amount=DOUBLE,
        transaction_type=STRING,
        merchant=STRING,
        location=STRING,
        is_foreign=BOOLEAN,
        is_high_risk_country=BOOLEAN,
        opening_balance=DOUBLE,
        closing_balance=DOUBLE,
        is_fraud=BOOLEAN,
        fraud_reasons=STRING,
    ),
    message_key="account_id",
    core_columns=("transaction_id", "account_id", "amount", "timestamp"),
)

ENTITIES = (CUSTOMER, ACCOUNT, TRANSACTION)

CONTACT_COLUMNS = ("name", "email", "phone", "address")

# A transaction joined to its account and customer; _txn, _acct and _cust resolve name collisions.
DENORMALIZED_SCHEMA = build_schema(
    transaction_id=STRING,
    timestamp=STRING,
    amount=DOUBLE,
    transaction_type=STRING,
    merchant=STRING,
    location=STRING,
    is_foreign=BOOLEAN,
    is_high_risk_country=BOOLEAN,
    opening_balance=DOUBLE,
    closing_balance=DOUBLE,
    account_id=STRING,
    account_type_txn=STRING,
    account_type_acct=STRING,
    account_number=STRING,
    balance=DOUBLE,
    created_at_acct=STRING,
    customer_id=STRING,
    name=STRING,
    email=STRING,
    phone=STRING,
    address=STRING,
    dob=STRING,
    created_at_cust=STRING,
    is_fraud=BOOLEAN,
    fraud_reasons=STRING,
)

MESSAGES_SCHEMA = build_schema(
    topic=STRING,
    partition_no=LONG,
    msg_offset=LONG,
    arrived_at=TIMESTAMP_NTZ,
    value=BinaryType(),
)
MESSAGE_POSITION = ("partition_no", "msg_offset")
ARRIVAL_ORDER = ("arrived_at", *MESSAGE_POSITION)

EXPORT_LINES_SCHEMA = build_schema(file_name=STRING, line_no=LONG, line_text=STRING)

BLOCK_LISTS_SCHEMA = build_schema(
    entry_id=LONG,
    list_name=STRING,
    entry=STRING,
    listed_at=TIMESTAMP_NTZ,
    delisted_at=TIMESTAMP_NTZ,
)

RULE_TERMS_SCHEMA = build_schema(
    term_id=LONG,
    rule_name=STRING,
    field_name=STRING,
    comparison=STRING,
    number_arg=DOUBLE,
    text_args=ArrayType(STRING),
)

INPUT_SCHEMAS = {
    **{entity.table: entity.schema for entity in ENTITIES},
    "topic_messages": MESSAGES_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
    "block_lists": BLOCK_LISTS_SCHEMA,
    "rule_terms": RULE_TERMS_SCHEMA,
}
