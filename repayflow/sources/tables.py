"""Warehouse tables of a lending book, read from Parquet by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DUES_TABLE = "loan_dues"
CONTACTS_TABLE = "collection_contacts"
DUE_UPLOADS_TABLE = "due_uploads"
CONTACT_UPLOADS_TABLE = "contact_uploads"
OUTCOMES_TABLE = "loan_outcomes"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``; scans prune and push down."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_dues(spark: SparkSession, folder: str) -> DataFrame:
    """Instalment snapshots (``loan_dues``): one row per due and export."""
    return read_table(spark, folder, DUES_TABLE)


def read_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Collection contacts (``collection_contacts``), repeated deliveries included."""
    return read_table(spark, folder, CONTACTS_TABLE)


def read_due_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Raw due CSV lines (``due_uploads``), every value as text."""
    return read_table(spark, folder, DUE_UPLOADS_TABLE)


def read_contact_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Raw contact CSV lines (``contact_uploads``), every value as text."""
    return read_table(spark, folder, CONTACT_UPLOADS_TABLE)


def read_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Default and write-off dates (``loan_outcomes``), one row per loan."""
    return read_table(spark, folder, OUTCOMES_TABLE)
