"""Jobs over hand-made CSV uploads: typing, date validation, upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repayflow.functions.parsing import is_missing_text, parse_mixed_timestamp, parse_timestamp_columns
from repayflow.operators.dedup import latest_per_key
from repayflow.plans import core
from repayflow.sources import tables, uploads


def ingest_due_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Due upload lines typed by column name, one row per (file, line)."""
    return uploads.type_due_lines(tables.read_due_uploads(spark, folder))


def ingest_contact_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Contact upload lines typed by column name, one row per (file, line)."""
    return uploads.type_contact_lines(tables.read_contact_uploads(spark, folder))


def parse_mixed_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Due-date text of each upload line beside its parsed timestamp."""
    raw = tables.read_due_uploads(spark, folder).select(*uploads.LINE_KEY, "due_date").distinct()
    raw = raw.select("source_file", F.col("line_number").cast("int").alias("line_number"), "due_date")
    parsed = parse_timestamp_columns(raw.withColumn("due_date_text", F.col("due_date")), ["due_date"])
    return parsed.select("source_file", "line_number", "due_date_text", "due_date")


def unreadable_dates(raw: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Lines whose date text is present but cannot be read as a date, long form."""
    parts = [
        raw.select(
            F.lit(table_name).alias("table_name"),
            "source_file",
            F.col("line_number").cast("int").alias("line_number"),
            F.lit(c).alias("column_name"),
            F.col(c).alias("date_text"),
        ).where(~is_missing_text(c) & parse_mixed_timestamp(c).isNull())
        for c in columns
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unparseable_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Validation report: upload dates that are present yet unreadable."""
    dues = unreadable_dates(tables.read_due_uploads(spark, folder), "due_uploads", ["due_date", "extracted_at"])
    contacts = unreadable_dates(tables.read_contact_uploads(spark, folder), "contact_uploads", ["created_at"])
    return dues.unionByName(contacts).dropDuplicates(["table_name", "source_file", "line_number", "column_name"])


def merge_uploads_into(current: DataFrame, typed_lines: DataFrame) -> DataFrame:
    """Upsert typed due lines into current dues, the latest extract winning.

    Per due_id the winner has the greatest extracted_at (null lowest); on a
    tie an upload line beats the table row, and between lines the greatest
    source_file, then line_number.  Columns uploads lack come from the table
    row of that due_id (null when there is none).  ``source`` names the
    winner.  One shuffle by due_id; merging the same lines again changes
    nothing, because an upload already merged wins its tie with itself.
    """
    table_cols = current.columns
    upload_cols = [c for c in uploads.DUE_UPLOAD_COLUMNS if c in table_cols]
    only_table = [c for c in table_cols if c not in upload_cols]
    lines = typed_lines.where(F.col("due_id").isNotNull())
    cand = current.select(
        *[F.col(c) for c in table_cols],
        F.lit("table").alias("source"),
        F.lit(0).alias("_is_upload"),
        F.lit(None).cast("string").alias("_file"),
        F.lit(None).cast("int").alias("_line"),
    ).unionByName(
        lines.select(
            *[F.col(c).cast(current.schema[c].dataType) for c in upload_cols],
            *[F.lit(None).cast(current.schema[c].dataType).alias(c) for c in only_table],
            F.lit("upload").alias("source"),
            F.lit(1).alias("_is_upload"),
            F.col("source_file").alias("_file"),
            F.col("line_number").alias("_line"),
        )
    )
    # Table-only columns of each due, read from its table row.
    fill = F.struct(*[F.col(c) for c in only_table])
    cand = cand.withColumn(
        "_fill",
        F.first(F.when(F.col("_is_upload") == 0, fill), ignorenulls=True).over(
            Window.partitionBy("due_id")
        ),
    )
    winner = latest_per_key(
        cand,
        ["due_id"],
        [
            F.col("extracted_at").desc_nulls_last(),
            F.col("_is_upload").desc(),
            F.col("_file").desc_nulls_last(),
            F.col("_line").desc_nulls_last(),
        ],
    )
    cols = [
        F.col(f"_fill.{c}").alias(c) if c in only_table else F.col(c)
        for c in table_cols
    ]
    return winner.select(*cols, "source")


def merge_due_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Current dues with the typed due uploads upserted, latest extract winning."""
    return merge_uploads_into(core.current_dues(spark, folder), ingest_due_uploads(spark, folder))
