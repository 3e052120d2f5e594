"""Alerts for promises to pay that passed without a known payment, from arriving contacts.

The clock of the stream is the latest load time seen.  Each micro-batch moves it on and

1. stores the promises and the payments that it brought;
2. takes the promises whose alert time the clock has just passed, and those of loans
   with new payments;
3. looks up when each one's first payment became known, and writes an alert for those
   where that was too late or has not happened.

A batch that is repeated after a stop replaces its own output, and readers take a
promise's latest version, so every alert is raised once.  Rows that arrive out of
load order correct the alerts that they touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType, TimestampNTZType

from repayflow.plans.outcomes import PAID, PROMISED
from repayflow.session import materialize
from repayflow.streaming.loan_streams import file_stream, run_batches
from repayflow.streaming.store import BATCH, BUCKETS, PRESENT, latest_versions, read_store, touched_buckets, write_batch

ALERT = ["contact_id", "lan", "created_at", "disp_outcome_date", "alert_at", "cleared_at"]


def promises_of(contacts: DataFrame) -> DataFrame:
    """Promises to pay with ``alert_at``: the end of the promised day, or when the promise was loaded if later."""
    dated = contacts.where("lan is not null and created_at is not null and disp_outcome_date is not null")
    night = F.date_add(F.col("disp_outcome_date").cast("date"), 1).cast("timestamp_ntz")
    return dated.where(F.col("disp_outcome") == PROMISED).select("contact_id", "lan", "created_at", "disp_outcome_date", F.greatest(night, "loaded_at").alias("alert_at"))


def payments_of(contacts: DataFrame) -> DataFrame:
    """Payments that contacts recorded, with the time at which they became known."""
    return contacts.where((F.col("disp_outcome") == PAID) & F.col("lan").isNotNull() & F.col("created_at").isNotNull()).select("lan", "created_at", "loaded_at")


def with_first_payment(promises: DataFrame, payments: DataFrame) -> DataFrame:
    """``promises`` with ``cleared_at``: when the first payment made after each one and by its day became known.

    Payments are summed up per loan and day, so promises and payments of a loan are never
    paired.  On the promise's own day only later payments count, found by a running minimum.
    """
    day = F.col("created_at").cast("date")
    paid = payments.select("lan", day.alias("day"), F.col("created_at").alias("at"), "loaded_at")
    made = promises.select("contact_id", "lan", day.alias("day"), F.col("created_at").alias("at"), F.col("disp_outcome_date").cast("date").alias("until"))
    # The latest come first, and promises before payments of the same instant.
    later = Window.partitionBy("lan", "day").orderBy(F.desc("at"), F.col("contact_id").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    same_day = made.where("until >= day").drop("until").unionByName(paid, allowMissingColumns=True)
    same_day = same_day.withColumn("known", F.min("loaded_at").over(later)).where("contact_id is not null").select("contact_id", "known")
    daily = paid.groupBy("lan", "day").agg(F.min("loaded_at").alias("known"))
    following = made.where("until > day").select("contact_id", "lan", F.explode(F.sequence(F.date_add("day", 1), "until")).alias("day"))
    known = same_day.union(following.join(daily, ["lan", "day"]).select("contact_id", "known"))
    return promises.join(known.groupBy("contact_id").agg(F.min("known").alias("cleared_at")), "contact_id", "left")


def start_promise_alerts(
    spark: SparkSession, source: str, state: str, schema: StructType, files_per_batch: int = 1, available_now: bool = True, buckets: int = BUCKETS
) -> StreamingQuery:
    """Raises alerts as contact files arrive below ``source``; ``state`` is the stream's own folder."""
    base = state.rstrip("/")
    empty = spark.createDataFrame([], schema)
    kinds = {"promises": promises_of, "payments": payments_of}
    clock_schema = StructType().add("clock", TimestampNTZType())

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        for name, rows_of in kinds.items():
            write_batch(rows_of(batch), f"{base}/{name}", batch_id, buckets)
        write_batch(batch.agg(F.max("loaded_at").alias("clock")), f"{base}/clock", batch_id)
        clocks = read_store(spark, f"{base}/clock", clock_schema).where(F.col(BATCH) <= batch_id)
        now, before = clocks.agg(F.max("clock"), F.max(F.when(F.col(BATCH) < batch_id, F.col("clock")))).first()
        if now is None:
            return
        promises = read_store(spark, f"{base}/promises", promises_of(empty).schema, through=batch_id)
        due = promises.where(F.col("alert_at") <= F.lit(now))
        fresh = F.lit(True) if before is None else (F.col("alert_at") > F.lit(before)) | (F.col(BATCH) == batch_id)
        paying = payments_of(batch).select("lan").distinct()
        touched = due.where(fresh).unionByName(due.where(~fresh).join(paying, "lan", "left_semi"))
        touched = materialize(touched.drop(BATCH).dropDuplicates(["contact_id"]))
        payments = read_store(spark, f"{base}/payments", payments_of(empty).schema, touched_buckets(touched, buckets), through=batch_id).drop(BATCH)
        known = with_first_payment(touched, payments)
        missed = F.col("cleared_at").isNull() | (F.col("cleared_at") > F.col("alert_at"))
        write_batch(known.select(*ALERT, missed.alias(PRESENT)), f"{base}/alerts", batch_id, buckets, reread=False)

    return run_batches(file_stream(spark, source, schema, files_per_batch), handle, f"{base}/checkpoint", available_now)


def read_promise_alerts(spark: SparkSession, state: str) -> DataFrame:
    """All alerts so far; ``cleared_at`` is when a payment became known after all."""
    return latest_versions(spark.read.parquet(f"{state.rstrip('/')}/alerts"), ["contact_id"]).select(*ALERT)
