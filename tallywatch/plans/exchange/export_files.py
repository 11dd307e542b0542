"""Ingest a legacy CSV export that may be malformed, and refresh its customer details."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.catalog import job
from tallywatch.functions.text import empty_to_null, to_single_line
from tallywatch.operators.records import deduplicate_by_id
from tallywatch.operators.skew import skew_join
from tallywatch.schemas import CONTACT_COLUMNS, DENORMALIZED_SCHEMA
from tallywatch.sources.exports import open_export
from tallywatch.sources.inputs import Inputs, read_customers
from tallywatch.sources.scratch import materialize
from tallywatch.sources.tables import Table, resolve_output_folder, write_table


@job
def load_export_csv(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Load a CSV export into the typed, deduplicated table `export_records`.

    Header rows may be missing or appear on any line. Blank and malformed lines are written to
    `export_quarantine`, so every line is accounted for.
    """
    export = open_export(spark, inputs)
    write_table(export.rejected, output_dir, "export_quarantine")
    deduplicated = export.records.groupBy(*DENORMALIZED_SCHEMA.names).agg(
        F.count("*").alias("copies")
    )
    return write_table(
        deduplicated, output_dir, "export_records", lines=F.sum("copies")
    )


def with_current_contacts(records: DataFrame, customers: DataFrame) -> DataFrame:
    """Update records with their customer's current contact details and add `changed_fields`.

    Values are normalized to the export format: single-line, with empty strings as null.
    Records with no matching customer are left unchanged.
    """
    contact = F.struct(
        *[empty_to_null(to_single_line(name)).alias(name) for name in CONTACT_COLUMNS]
    )
    contacts = deduplicate_by_id(customers, "customer_id", contact.alias("current"))
    current = F.col("current")
    refreshed = {
        name: F.when(current.isNull(), F.col(name)).otherwise(current[name])
        for name in CONTACT_COLUMNS
    }
    changed = [
        F.when(~value.eqNullSafe(F.col(name)), name)
        for name, value in refreshed.items()
    ]
    return (
        skew_join(records, contacts, "customer_id", "left")
        .withColumns({**refreshed, "changed_fields": F.concat_ws(",", *changed)})
        .drop("current")
    )


@job
def refresh_export_owners(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Refresh the contact details in an export and return the records that changed.

    All records, changed or not, are written to the CSV table `refreshed_export`.
    """
    records = materialize(open_export(spark, inputs).records)
    refreshed = with_current_contacts(records, read_customers(spark, inputs))
    output_table = Table(
        spark, f"{resolve_output_folder(spark, output_dir)}/refreshed_export", "csv"
    )
    output_table.replace(refreshed.select(*DENORMALIZED_SCHEMA.names))
    return refreshed.filter(F.col("changed_fields") != "").select(
        "file_name",
        "line_no",
        "transaction_id",
        "customer_id",
        *CONTACT_COLUMNS,
        "changed_fields",
    )
