"""Hand-made CSV uploads: read every value as text, type it by column name.

Uploads are bound by header name, never by position, and parsed with the
tolerant expressions of ``repayflow.functions.parsing``: missing-value
tokens, spreadsheet junk, ``1.0`` flags, padded numbers and dates in mixed
layouts.  No line is dropped for a bad value; the value becomes null.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator, Sequence
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from repayflow.operators.dedup import latest_per_key
from repayflow.functions.parsing import (
    parse_decimal,
    parse_flag,
    parse_timestamp_columns,
    parse_whole,
    text_or_null,
)
from repayflow.schemas import DUE_FLAGS, require_columns

LINE_KEY = ["source_file", "line_number"]

DUE_WHOLE = {"due_id": "bigint", "lan": "bigint", "mob_due": "int", "due_loan_count": "int"}
DUE_DECIMALS = [
    "pre_due_pos",
    "monthend_pos",
    "bounce_pos",
    "unresolved_pos",
    "current_bounce_pos",
    "current_unresolved_pos",
    "emi_amount_expected_retro",
    "bounce_tp3_pos",
    "bounce_tp5_pos",
    "current_monthend_pos",
    "proportion_of_payment",
    "credit_utilization",
]
DUE_UPLOAD_COLUMNS = [
    "due_id",
    "lan",
    "due_date",
    "mob_due",
    "due_loan_count",
    "due_level_tenor_type",
    *DUE_DECIMALS,
    *DUE_FLAGS,
    "extracted_at",
]
CONTACT_TEXT = ["type", "contact_category", "response_sentiment", "disp_source", "disp_outcome"]
CONTACT_UPLOAD_COLUMNS = ["contact_id", "lan", "created_at", *CONTACT_TEXT, "call_duration"]


def _first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first line that a task meets, if it begins a file; the task reads no further."""
    for batch in batches:
        if batch.num_rows:
            yield batch.slice(0, 1 if batch.column("block")[0].as_py() == 0 else 0)
            return


def _as_argument(path: str) -> str:
    """A file's path as Spark reports it, in the form in which Spark takes it: plain, with wildcards escaped."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", unquote(path))


def _headers(spark: SparkSession, paths: list[str]) -> dict[tuple[str, ...], list[str]]:
    """The files below ``paths``, grouped by their header line; of each file only the start is read.

    A session of its own gives every file to a task of its own.  Where the cluster's
    settings put several into one task, the others follow in the next pass.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", session.conf.get("spark.sql.files.maxPartitionBytes"))
    # The two ways in which Spark names a local file differ in their slashes.
    plain = lambda f: re.sub("^file:/+", "file:/", f)
    left = set(map(plain, spark.read.text(paths).inputFiles()))
    files: dict[tuple[str, ...], list[str]] = {}
    while left:
        lines = session.read.text([_as_argument(f) for f in sorted(left)])
        lines = lines.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
        found = lines.mapInArrow(_first_lines, lines.schema).collect()
        if not found:
            break  # what is left is empty
        for row in found:
            names = next(csv.reader([row.value.lstrip("\ufeff")]), [])
            files.setdefault(tuple(n.strip() for n in names), []).append(_as_argument(row.file))
        after = left - {plain(row.file) for row in found}
        if len(after) == len(left):
            raise RuntimeError(f"cannot match {found[0].file} with the listed files")
        left = after
    return files


def read_csv_text(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """CSV files as text, bound by header name, with ``source_file`` and ``line_number``.

    Each file may have its own column order and further columns; one that lacks a
    column of ``columns`` is an error before any data is read.  A file that brings
    ``source_file`` and ``line_number`` keeps them; else they are the file's full
    path and the record's number in it, the header being 1.  Quoted values may
    hold commas, quotes and line breaks, so a file is always read as a whole.
    An empty field is null; other text stays exactly as written.
    """
    parts = []
    for header, files in sorted(_headers(spark, [paths] if isinstance(paths, str) else list(paths)).items()):
        missing = [c for c in columns if c not in header]
        if missing:
            raise ValueError(f"{files[0]} lacks required column(s): {', '.join(missing)}")
        schema = StructType([StructField(f"_{i}", StringType()) for i in range(len(header))])
        rows = spark.read.schema(schema).csv(
            files, header=True, enforceSchema=True, multiLine=True, quote='"', escape='"',
            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        )
        named = [F.col(f"_{header.index(c)}").alias(c) for c in columns]
        if all(c in header for c in LINE_KEY):
            rows = rows.select(*(F.col(f"_{header.index(c)}").alias(c) for c in LINE_KEY), *named)
        else:
            rows = rows.select(F.col("_metadata.file_path").alias("source_file"), F.monotonically_increasing_id().alias("_at"), *named)
            line = F.row_number().over(Window.partitionBy("source_file").orderBy("_at")) + 1
            rows = rows.select("source_file", line.cast("string").alias("line_number"), *columns)
        parts.append(rows)
    return reduce(DataFrame.unionByName, parts)


def read_due_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Typed dues from CSV files, one row per line."""
    return type_due_lines(read_csv_text(spark, paths, DUE_UPLOAD_COLUMNS))


def read_contact_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Typed contacts from CSV files, one row per line."""
    return type_contact_lines(read_csv_text(spark, paths, CONTACT_UPLOAD_COLUMNS))


def _lines(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (source_file, line_number).  Lines sharing that key are
    exact repeats, so a hash ``distinct`` over the needed columns keeps one."""
    return df.select(*LINE_KEY, *columns).distinct()


def type_due_lines(raw: DataFrame) -> DataFrame:
    """Typed dues, one row per distinct (source_file, line_number)."""
    require_columns(raw, [*LINE_KEY, *DUE_UPLOAD_COLUMNS], "due upload")
    cols = [F.col("source_file"), F.col("line_number").cast("int").alias("line_number")]
    for c in DUE_UPLOAD_COLUMNS:
        if c in DUE_WHOLE:
            cols.append(parse_whole(c, DUE_WHOLE[c]).alias(c))
        elif c in DUE_DECIMALS:
            cols.append(parse_decimal(c).alias(c))
        elif c in DUE_FLAGS:
            cols.append(parse_flag(c).alias(c))
        elif c in ("due_date", "extracted_at"):
            cols.append(F.col(c))
        else:
            cols.append(text_or_null(c).alias(c))
    lines = parse_timestamp_columns(_lines(raw, DUE_UPLOAD_COLUMNS), ["due_date", "extracted_at"])
    return lines.select(*cols)


def type_contact_lines(raw: DataFrame) -> DataFrame:
    """Typed contacts, one row per distinct (source_file, line_number)."""
    require_columns(raw, [*LINE_KEY, *CONTACT_UPLOAD_COLUMNS], "contact upload")
    cols = [
        F.col("source_file"),
        F.col("line_number").cast("int").alias("line_number"),
        parse_whole("contact_id").alias("contact_id"),
        parse_whole("lan").alias("lan"),
        F.col("created_at"),
        *[text_or_null(c).alias(c) for c in CONTACT_TEXT],
        parse_decimal("call_duration").alias("call_duration"),
    ]
    lines = parse_timestamp_columns(_lines(raw, CONTACT_UPLOAD_COLUMNS), ["created_at"])
    return lines.select(*cols)


def dues_from_lines(typed: DataFrame) -> DataFrame:
    """One due per due_id from typed lines: greatest extracted_at (null
    lowest), then greatest source_file and line_number."""
    return latest_per_key(
        typed.where(F.col("due_id").isNotNull()),
        ["due_id"],
        [F.col("extracted_at").desc_nulls_last(), F.col("source_file").desc(), F.col("line_number").desc()],
    )


def contacts_from_lines(typed: DataFrame) -> DataFrame:
    """One contact per contact_id from typed lines: the last line of the
    greatest source_file."""
    return latest_per_key(
        typed.where(F.col("contact_id").isNotNull()),
        ["contact_id"],
        [F.col("source_file").desc(), F.col("line_number").desc()],
    )
