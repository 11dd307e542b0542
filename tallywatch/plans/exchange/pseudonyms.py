"""Pseudonymize the export for analysts by tokenizing customer and account identifiers."""

import hashlib
import hmac
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from tallywatch.catalog import job
from tallywatch.functions.times import parse_date
from tallywatch.schemas import CONTACT_COLUMNS, build_schema
from tallywatch.sources.exports import open_export
from tallywatch.sources.inputs import Inputs
from tallywatch.sources.scratch import create_local_df
from tallywatch.sources.tables import Table, resolve_output_folder

IDENTIFYING_COLUMNS = ("account_id", "account_number", "customer_id", *CONTACT_COLUMNS)

# SHA-256 block size and the HMAC inner and outer pad bytes (RFC 2104).
_BLOCK_BYTES, _PADS = 64, (0x36, 0x5C)


def with_tokens(df: DataFrame, columns: Sequence[str], secret: str) -> DataFrame:
    """Replace each of the given string columns with `<name>_token`, preserving nulls.

    A token is the hex-encoded HMAC-SHA-256 of the value, using a per-column key derived as
    HMAC(secret, column name). Keys are passed as data to keep them out of query plans and logs.
    """
    if not secret:
        raise ValueError("Tokens need a secret")
    keys = [
        hmac.digest(secret.encode(), name.encode(), hashlib.sha256) for name in columns
    ]
    key_blocks = [key.ljust(_BLOCK_BYTES, b"\0") for key in keys]
    padded_keys = [
        bytes(byte ^ pad for byte in block) for block in key_blocks for pad in _PADS
    ]
    keys_df = create_local_df(
        df.sparkSession, [(padded_keys,)], build_schema(keys=ArrayType(BinaryType()))
    )

    def tokenize_column(index: int, name: str) -> Column:
        inner_key = F.col("_keys")[2 * index]
        outer_key = F.col("_keys")[2 * index + 1]
        inner_digest = F.unhex(
            F.sha2(F.concat(inner_key, F.col(name).cast("binary")), 256)
        )
        return F.sha2(F.concat(outer_key, inner_digest), 256)

    return (
        df.withColumn("_keys", keys_df.distinct().scalar())
        .withColumns(
            {name: tokenize_column(index, name) for index, name in enumerate(columns)}
        )
        .withColumnsRenamed({name: f"{name}_token" for name in columns})
        .drop("_keys")
    )


@job
def pseudonymize_export(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    secret: str = "",
) -> DataFrame:
    """Write an export to `pseudonymized_csv` with customer and account identifiers tokenized.

    `secret` is required. Tokens are deterministic across runs with the same secret, and cannot be
    computed from guessed values without it. Dates of birth are generalized to the year.
    """
    pseudonymized = (
        with_tokens(open_export(spark, inputs).records, IDENTIFYING_COLUMNS, secret)
        .withColumn("dob", F.year(parse_date("dob")))
        .withColumnRenamed("dob", "birth_year")
    )
    Table(
        spark, f"{resolve_output_folder(spark, output_dir)}/pseudonymized_csv", "csv"
    ).replace(pseudonymized)
    return pseudonymized
