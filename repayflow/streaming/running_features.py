"""Contact features kept current at a cost that follows the new contacts.

The gaps between contacts depend on their order, yet summaries of separate
stretches of time can be merged: counts and gap sums add up, and the gap between
two stretches lies between the last contact of one and the first of the next.
The job keeps such summaries per loan and day, per loan and month, and per loan.
A batch files its contacts under their own days, however late they come; then
only those days are summed up again, their months from days and their loans from
months.  A loan with a long history so costs a batch no more than the contacts of
the touched days and one row per day and month beside them.

Stores are keyed by batch as in ``loan_streams``: a batch replayed after a stop
replaces what it wrote, and the latest version of a summary counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from repayflow.functions.expressions import days_between, indicator, without_nan
from repayflow.operators.rollups import with_channel_shares
from repayflow.schemas import ANSWERED, CALL, CONTACTS_REQUIRED, FIELD, NOT_ANSWERED, SENTIMENTS, SMS
from repayflow.session import materialize
from repayflow.streaming.loan_streams import file_stream, run_batches
from repayflow.streaming.store import (
    BATCH,
    BUCKETS,
    latest_versions,
    read_store,
    touched_buckets,
    write_batch,
    write_parts,
)

#: The sequences whose gaps are averaged, and the feature that each one gives.
GAP_MEANS = {
    "any": "avg_time_between_all",
    CALL: "avg_time_between_calls",
    SMS: "avg_time_between_sms",
    FIELD: "avg_time_between_field",
}
#: Contacts without a time have no gaps; they are spread over so many days of a month of their own.
TIMELESS_DAYS, TIMELESS_MONTH = 64, 0

#: What is counted: a column and the label that it must hold (None: any).
COUNTS = {
    "call_count": ("type", CALL),
    "sms_count": ("type", SMS),
    "field_count": ("type", FIELD),
    "total_contacts": ("type", None),
    "answered": ("contact_category", ANSWERED),
    "not_answered": ("contact_category", NOT_ANSWERED),
    **{name: ("response_sentiment", label) for name, label in SENTIMENTS.items()},
    "timed_calls": ("call_duration", None),
}


def _month(time: Column) -> Column:
    return F.coalesce(F.year(time) * 12 + F.month(time), F.lit(TIMELESS_MONTH)).cast("int")


def _day(time: Column, contact: Column) -> Column:
    return F.coalesce(F.dayofmonth(time), F.pmod(F.xxhash64(contact), F.lit(TIMELESS_DAYS)).cast("int"))


def _single(contacts: DataFrame, keys: list[str]) -> DataFrame:
    """Every contact as the summary of a stretch that holds nothing else."""
    contacts = contacts.withColumn("call_duration", without_nan("call_duration"))
    held = {name: F.col(c).isNotNull() if label is None else F.col(c) == label for name, (c, label) in COUNTS.items()}
    out = [indicator(condition).cast("long").alias(name) for name, condition in held.items()]
    out.append(F.coalesce("call_duration", F.lit(0.0)).cast("double").alias("call_seconds"))
    for of in GAP_MEANS:
        time = F.col("created_at") if of == "any" else F.when(F.col("type") == of, F.col("created_at"))
        none = F.lit(0).cast("long")
        out += [time.alias(f"first_{of}"), time.alias(f"last_{of}"), none.alias(f"days_{of}"), none.alias(f"gaps_{of}")]
    return contacts.select(*keys, *out)


def merge(stretches: DataFrame, keys: list[str]) -> DataFrame:
    """One summary per key from those of stretches that do not overlap in time."""
    earlier = Window.partitionBy(*keys).orderBy(F.col("first_any").asc_nulls_last())
    earlier = earlier.rowsBetween(Window.unboundedPreceding, -1)
    between = {of: days_between(F.max(f"last_{of}").over(earlier), f"first_{of}").alias(f"between_{of}") for of in GAP_MEANS}
    sums = [F.sum(name).alias(name) for name in (*COUNTS, "call_seconds")]
    for of in GAP_MEANS:
        gap = F.col(f"between_{of}")
        sums += [
            F.min(f"first_{of}").alias(f"first_{of}"),
            F.max(f"last_{of}").alias(f"last_{of}"),
            F.sum(F.col(f"days_{of}") + F.coalesce(gap, F.lit(0))).alias(f"days_{of}"),
            F.sum(F.col(f"gaps_{of}") + F.when(gap.isNull(), 0).otherwise(1)).alias(f"gaps_{of}"),
        ]
    return stretches.select("*", *between.values()).groupBy(*keys).agg(*sums)


def _features(loans: DataFrame) -> DataFrame:
    means = [F.try_divide(F.col(f"days_{of}").cast("double"), f"gaps_{of}").alias(name) for of, name in GAP_MEANS.items()]
    calls = F.try_divide("call_seconds", "timed_calls").alias("avg_call_duration")
    return with_channel_shares(loans.select("lan", *COUNTS, *means, calls))


def start_running_contact_features(
    spark: SparkSession,
    source: str,
    state: str,
    schema: StructType,
    files_per_batch: int = 1,
    available_now: bool = True,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Keeps per-loan contact features current as contact files arrive."""
    base = state.rstrip("/")
    month, day = ["lan", "month"], ["lan", "month", "day"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        filed = batch.where("lan is not null").select(*CONTACTS_REQUIRED)
        filed = filed.withColumns({"month": _month(F.col("created_at")), "day": _day(F.col("created_at"), F.col("contact_id"))})
        write_parts(filed, f"{base}/contacts", batch_id, "month")
        columns = filed.drop("month").schema
        touched = read_store(spark, f"{base}/contacts", columns, part="month", through=batch_id).where(F.col(BATCH) == batch_id)
        touched = materialize(touched.select(*day).distinct())
        months = [r.month for r in touched.select("month").distinct().collect()]

        contacts = read_store(spark, f"{base}/contacts", columns, months, "month", through=batch_id).join(touched, day, "left_semi")
        days = merge(_single(contacts.dropDuplicates([*day, "contact_id"]), day), day)
        write_parts(days, f"{base}/days", batch_id, "month")

        held = read_store(spark, f"{base}/days", days.drop("month").schema, months, "month", through=batch_id)
        in_months = merge(latest_versions(held.join(touched, month, "left_semi"), day), month)
        write_batch(in_months, f"{base}/months", batch_id, buckets)

        held = read_store(spark, f"{base}/months", in_months.schema, touched_buckets(touched, buckets), through=batch_id)
        loans = merge(latest_versions(held.join(touched, "lan", "left_semi"), month), ["lan"])
        write_batch(_features(loans), f"{base}/result", batch_id, buckets, reread=False)

    return run_batches(file_stream(spark, source, schema, files_per_batch), handle, f"{base}/checkpoint", available_now)
