"""Hot-key slicing: balanced slices, and the same results with or without them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from repayflow.operators.segments import SEG, add_segments
from repayflow.operators.sequences import add_contact_gaps, add_due_sequence, add_group_contact_gaps, group_contact_gaps


def clustered(spark, n=1000):
    # Made-up contacts: one loan, 80% of its rows in one month of two years.
    base = dt.datetime(2023, 1, 1)
    rows = []
    for i in range(n):
        if i % 5:
            t = base + dt.timedelta(days=300, minutes=43 * i)
        else:
            t = base + dt.timedelta(days=(i * 7) % 730, hours=i % 24)
        rows.append((i, 1, t, "CALL" if i % 3 else "SMS"))
    rows.append((n, 1, None, "SMS"))
    rows.append((n + 1, None, base, "CALL"))
    return spark.createDataFrame(rows, "contact_id bigint, lan bigint, created_at timestamp_ntz, type string")


def test_slices_stay_balanced_when_rows_cluster(spark):
    df = clustered(spark)
    sliced, hot = add_segments(df, ["lan"], "created_at", ["contact_id"], 100)
    assert hot
    sizes = [r["count"] for r in sliced.where(F.col(SEG) >= 0).groupBy(SEG).count().collect()]
    assert len(sizes) >= 5
    assert max(sizes) <= 100


def test_slices_keep_time_order(spark):
    sliced, _ = add_segments(clustered(spark), ["lan"], "created_at", ["contact_id"], 100)
    bounds = (
        sliced.where((F.col(SEG) >= 0) & F.col("created_at").isNotNull())
        .groupBy(SEG)
        .agg(F.min("created_at").alias("lo"), F.max("created_at").alias("hi"))
        .orderBy(SEG)
        .collect()
    )
    for a, b in zip(bounds, bounds[1:]):
        assert a.hi <= b.lo


def test_sequences_equal_with_and_without_slices(spark):
    df = clustered(spark)
    whole = add_contact_gaps(df, rows_per_segment=10_000_000)
    cut = add_contact_gaps(df, rows_per_segment=37)
    cols = ["contact_id", "time_since_last_contact", "time_since_last_call", "time_since_last_sms"]
    assert sorted(whole.select(cols).collect()) == sorted(cut.select(cols).collect())
    dues = df.select(
        F.col("contact_id").alias("due_id"),
        "lan",
        F.col("created_at").alias("due_date"),
        F.when(F.col("type") == "CALL", "PL only").otherwise("EMI only").alias("due_level_tenor_type"),
    )
    cols = ["due_id", "time_since_last_due", "streak_id", "current_pl_streak", "is_pl_streak_end"]
    a = add_due_sequence(dues, rows_per_segment=10_000_000).select(cols).collect()
    b = add_due_sequence(dues, rows_per_segment=29).select(cols).collect()
    assert sorted(a) == sorted(b)


def test_rows_of_one_instant_and_without_a_time_are_split(spark):
    noon = dt.datetime(2024, 1, 1, 12)
    rows = [(i, 1, noon if i < 500 else None) for i in range(1000)]
    df = spark.createDataFrame(rows, "contact_id bigint, lan bigint, created_at timestamp_ntz")
    sliced, _ = add_segments(df, ["lan"], "created_at", ["contact_id"], 50)
    slices = sliced.groupBy(SEG).agg(F.count("*").alias("n"), F.min("contact_id").alias("lo"), F.max("contact_id").alias("hi"))
    slices = sorted(slices.collect(), key=lambda r: r[SEG])
    assert len(slices) >= 20 and max(r.n for r in slices) <= 50
    assert all(a.hi < b.lo for a, b in zip(slices, slices[1:]))


@pytest.mark.parametrize("slice_rows", [37, 10_000_000])
def test_gaps_within_groups_equal_those_of_each_group_alone(spark, slice_rows):
    df = clustered(spark)
    held = {"odd": F.col("contact_id") % 2 == 1, "early": F.col("created_at") < "2023-11-05", "none": F.lit(None).cast("boolean")}
    groups = [(F.struct(F.lit(name).alias("group")), c) for name, c in held.items()]
    got = add_group_contact_gaps(df, groups, rows_per_segment=slice_rows)
    alone = [add_contact_gaps(df.where(c), rows_per_segment=10_000_000).select(F.lit(name).alias("group"), "*") for name, c in held.items()]
    want = alone[0].unionByName(alone[1]).unionByName(alone[2]).select(got.columns)
    rows = got.collect()
    assert len(rows) > 500 and sorted(map(str, rows)) == sorted(map(str, want.collect()))


@pytest.mark.parametrize("slice_rows", [100, 10_000_000])
def test_repeated_contacts_are_merged_before_their_gaps_are_found(spark, slice_rows):
    df = clustered(spark)
    groups = [(F.struct(F.lit("all").alias("group")), F.lit(True)), (F.struct(F.lit("odd").alias("group")), F.col("contact_id") % 2 == 1)]
    first, again = (df.withColumn("loaded", F.lit(n)) for n in (1, 2))

    def merge(rows):
        return rows.groupBy(*[c for c in rows.columns if c != "loaded"]).agg(F.min("loaded").alias("loaded"))

    got = add_group_contact_gaps(again.union(first), groups, rows_per_segment=slice_rows, merge=merge)
    want = add_group_contact_gaps(first, groups, rows_per_segment=slice_rows)
    rows = got.collect()
    assert len(rows) > 500 and sorted(map(str, rows)) == sorted(map(str, want.collect()))


def test_loans_that_are_not_sliced_are_summed_where_they_lie(spark):
    # Made-up contacts: one loan of 400, forty of 5 and some without a loan.
    start = dt.datetime(2024, 1, 1)
    rows = [(i, None if i % 50 == 0 else 1 if i < 400 else i % 40 + 2, start + dt.timedelta(hours=i * 7 % 600), "CALL") for i in range(600)]
    df = spark.createDataFrame(rows, "contact_id bigint, lan bigint, created_at timestamp_ntz, type string")
    groups = [(F.struct(F.lit("all").alias("group")), F.lit(True)), (F.struct(F.lit("odd").alias("group")), F.col("contact_id") % 2 == 1)]
    whole, sliced = group_contact_gaps(df, groups, apart=True, rows_per_segment=100)
    sums = whole.groupBy("group", "lan").count()
    assert sums._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {r.lan for r in sliced.select("lan").distinct().collect()} == {1}
    want = add_group_contact_gaps(df.where("lan is not null"), groups, rows_per_segment=10_000_000)
    got = whole.collect() + sliced.collect()
    assert len(got) > 500 and sorted(map(str, got)) == sorted(map(str, want.collect()))
