"""The training-set job: features per overlapping 12-month window and loan.

Gaps, streaks and links are derived over each loan's whole history first,
then rows are copied into the windows holding their date (a single-scan
range split), then dues and contacts are rolled up per window and loan and
put side by side.  A window's first gap may therefore reach before its start
and its last streak end may depend on later dues; the ``*_no_lookahead``
jobs split first instead, so every feature sees only its window's rows.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repayflow.operators.rollups import contact_rollup, dues_rollup
from repayflow.operators.segments import slice_window
from repayflow.operators.windows import (
    DEFAULT_COUNT,
    DEFAULT_MONTHS,
    DEFAULT_START,
    filter_dates,
    in_date_range,
    split_by_windows,
    training_windows,
    window_array,
    window_structs,
)
from repayflow.plans import core
from repayflow.plans.loan_features import join_sides
from repayflow.schemas import DUES_REQUIRED, WINDOW_COLUMNS
from repayflow.sources import tables, uploads

WINDOW_KEYS = [*WINDOW_COLUMNS, "lan"]


def _layout(start=DEFAULT_START, count=DEFAULT_COUNT, months=DEFAULT_MONTHS) -> dict:
    return {"start": start, "count": count, "months": months}


def split_dues(dues: DataFrame, **layout) -> DataFrame:
    return split_by_windows(dues, "due_date", **(layout or _layout()))


def split_contacts(contacts: DataFrame, **layout) -> DataFrame:
    return split_by_windows(contacts, "created_at", **(layout or _layout()))


def training_split_dues(spark: SparkSession, folder: str) -> DataFrame:
    """Each current due copied into every training window holding its date."""
    dues = core.current_dues(spark, folder).select("due_id", "lan", "due_date")
    return split_dues(dues)


def training_split_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Each forward-linked contact copied into every window holding its time."""
    contacts = core.current_contacts(spark, folder, ["contact_id", "lan", "created_at"])
    dues = core.current_dues(spark, folder).select("due_id", "lan", "due_date")
    linked = core.link_forward(contacts, dues, payload=["due_id"], hot_source=core.link_times(spark, folder))
    return split_contacts(linked)


def date_range_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Current dues whose calendar due date lies in the first training window."""
    dues = core.current_dues(spark, folder).select("due_id", "lan", "due_date")
    return filter_dates(dues, "due_date", "2023-09-05", "2024-09-04")


def channel_filter(spark: SparkSession, folder: str, channel: str = "CALL") -> DataFrame:
    """Contacts of one channel, compared exactly.  Repeated deliveries are
    identical copies, so the filter runs before the dedup and reaches the
    Parquet scan."""
    raw = tables.read_contacts(spark, folder).where(F.col("type") == F.lit(channel))
    return core.distinct_contacts(raw.select("contact_id", "lan", "created_at", "call_duration"))


def window_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per training window: its dues, its contacts and its distinct loans."""
    dues = split_dues(core.current_dues(spark, folder).select("due_id", "lan", "due_date"))
    contacts = split_contacts(core.current_contacts(spark, folder, ["contact_id", "created_at"]))
    d = dues.groupBy(*WINDOW_COLUMNS).agg(
        F.count(F.lit(1)).alias("due_rows"), F.countDistinct("lan").alias("loans")
    )
    c = contacts.groupBy(*WINDOW_COLUMNS).agg(F.count(F.lit(1)).alias("contact_rows"))
    w = training_windows(spark)
    out = w.join(F.broadcast(d), WINDOW_COLUMNS, "left").join(F.broadcast(c), WINDOW_COLUMNS, "left")
    return out.select(
        *WINDOW_COLUMNS,
        F.coalesce("due_rows", F.lit(0)).cast("long").alias("due_rows"),
        F.coalesce("contact_rows", F.lit(0)).cast("long").alias("contact_rows"),
        F.coalesce("loans", F.lit(0)).cast("long").alias("loans"),
    )


# -- per-window rollups --------------------------------------------------------


def dues_by_window(
    current: DataFrame, lookahead: bool = True, hot_source: DataFrame | None = None, **layout
) -> DataFrame:
    """Dues rollup per window and loan.  With ``lookahead`` gaps and streaks
    come from the whole history; without, from the window's own dues."""
    current = core.check_dues(current)
    if lookahead:
        rows = split_dues(core.enrich_dues(current, hot_source=hot_source), **layout)
    else:
        rows = core.enrich_dues(
            current, keys=("window_key", "lan"), hot_source=hot_source, split=lambda rows: split_dues(rows, **layout)
        )
    return dues_rollup(rows.where(F.col("lan").isNotNull()), WINDOW_KEYS)


def contacts_by_window(
    contacts: DataFrame, lookahead: bool = True, hot_source: DataFrame | None = None, **layout
) -> DataFrame:
    """Contact rollup per window and loan, gaps from whole history or from
    the window's own contacts."""
    contacts = core.check_contacts(contacts)
    if lookahead:
        rows = split_contacts(core.ensure_gaps(contacts, hot_source=hot_source), **layout)
    else:
        windows = window_structs(**(layout or _layout()))
        held = [(w, in_date_range("created_at", w["window_start"], w["window_end"])) for w in windows]
        rows = core.add_group_gaps(contacts, held, hot_source=hot_source)
    return contact_rollup(rows.where(F.col("lan").isNotNull()), WINDOW_KEYS)


def dues_features_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Dues rollup for every loan in each window, gaps and streaks from full history."""
    return dues_by_window(core.current_dues(spark, folder), hot_source=core.due_times(spark, folder))


def contact_features_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Contact rollup for every loan in each window, gaps from full history."""
    return contacts_by_window(
        core.current_contacts(spark, folder, core.CONTACT_ROLLUP_COLUMNS), hot_source=core.contact_times(spark, folder)
    )


def dues_features_by_window_no_lookahead(spark: SparkSession, folder: str) -> DataFrame:
    """Dues rollup per window with gaps and streaks from the window's dues alone."""
    return dues_by_window(core.current_dues(spark, folder), lookahead=False, hot_source=core.due_times(spark, folder))


def contact_features_by_window_no_lookahead(spark: SparkSession, folder: str) -> DataFrame:
    """Contact rollup per window with gaps from the window's contacts alone."""
    contacts = core.current_contacts(spark, folder, core.CONTACT_ROLLUP_COLUMNS)
    return contacts_by_window(contacts, lookahead=False, hot_source=core.contact_times(spark, folder))


def build_window_features(
    dues: DataFrame, contacts: DataFrame, hot: core.HotSources | None = None, **layout
) -> DataFrame:
    """The training table: one row per window and loan with dues and contact
    features side by side (a side without rows in the window is all null).

    No feature reads the link of a contact to its next due, so contacts are not
    linked here; ``training_split_contacts`` gives the linked rows.  ``hot``
    gives cheap per-loan row sources for the hot-loan checks.
    """
    hot = hot or core.HotSources.of_frames(dues, contacts)
    gapped = core.ensure_gaps(core.check_contacts(contacts), hot_source=hot.contacts)
    return join_sides(
        dues_by_window(dues, hot_source=hot.dues, **layout),
        contacts_by_window(gapped, **layout),
        WINDOW_KEYS,
    )


def loan_window_features(spark: SparkSession, folder: str) -> DataFrame:
    """Training table from the warehouse tables (current dues, distinct contacts)."""
    return build_window_features(
        core.current_dues(spark, folder),
        core.current_contacts(spark, folder, core.CONTACT_ROLLUP_COLUMNS),
        core.HotSources.of(spark, folder),
    )


def loan_window_features_from_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Training table from the raw CSV uploads: parse, type, dedupe, then the
    same job; uploads bring no gap columns, so all gaps are derived."""
    dues = uploads.dues_from_lines(uploads.type_due_lines(tables.read_due_uploads(spark, folder)))
    contacts = uploads.contacts_from_lines(uploads.type_contact_lines(tables.read_contact_uploads(spark, folder)))
    return build_window_features(dues, contacts)


def _windows_by_loan(side: DataFrame, name: str) -> DataFrame:
    """Per loan, the features of a rollup by window and loan as a map from ``window_key``."""
    features = F.struct(*[c for c in side.columns if c not in WINDOW_KEYS])
    windows = F.collect_list(F.struct("window_key", features.alias("features")))
    return side.groupBy("lan").agg(F.map_from_entries(windows).alias(name))


def join_loans(loans: DataFrame, dues_side: DataFrame, contact_side: DataFrame, *more_contacts: DataFrame) -> DataFrame:
    """Both rollups side by side per window and loan, for the loans in ``loans``, whose
    other columns come last.  A side without rows is all null; loans without either are left out.

    The rollups are joined by loan, as their rows lie by loan already.  A join by window
    and loan would shuffle and sort every feature again.  ``more_contacts`` are contact
    rollups of other loans, whose rows may lie elsewhere.
    """
    joined = loans.join(_windows_by_loan(dues_side, "_dues"), "lan", "left")
    parts = {f"_contacts{i}": side for i, side in enumerate([contact_side, *more_contacts])}
    for name, side in parts.items():
        joined = joined.join(_windows_by_loan(side, name), "lan", "left")
    joined = joined.withColumn("_contacts", F.coalesce(*parts))
    rows = [
        F.struct(w.alias("_window"), *[F.try_element_at(side, w["window_key"]).alias(f"{side}_row") for side in ("_dues", "_contacts")])
        for w in window_structs()
    ]
    rows = joined.select(*loans.columns, F.inline(F.array(*rows))).where("_dues_row is not null or _contacts_row is not null")
    return rows.select("_window.*", "lan", "_dues_row.*", "_contacts_row.*", *[c for c in loans.columns if c != "lan"])


def repayment_training_set(spark: SparkSession, folder: str, horizon_days: int = 90) -> DataFrame:
    """What was known of each loan when a window closed, and whether it then defaulted.

    A window sees only the snapshots exported and contacts loaded by its last day.
    ``defaulted`` is 1 when the loan's first default or write-off falls within
    ``horizon_days`` after it; loans that had defaulted by then are left out.
    """
    def arrived(time: str, w: Column) -> Column:
        """Whether window ``w`` holds ``time`` and the row had arrived by its end."""
        return in_date_range(time, w["window_start"], w["window_end"]) & (F.col("_arrived").cast("date") <= w["window_end"])

    def in_any(time: str) -> Column:
        return functools.reduce(operator.or_, [arrived(time, w) for w in window_structs()])

    # A due's later snapshot replaces it.
    replaced = F.col("_replaced").cast("date")
    known_windows = F.filter(
        window_array(), lambda w: arrived("due_date", w) & (replaced.isNull() | (replaced > w["window_end"]))
    )

    # The next snapshot may name another loan or date, so it is sought by due, among ids and
    # times alone.  Where there is one, a row with its time follows the replaced snapshot to
    # its loan; the many columns are shuffled only there.
    next_export = F.lead("_arrived").over(Window.partitionBy("due_id").orderBy("_arrived"))
    snapshots = tables.read_dues(spark, folder).where("extracted_at is not null")
    snapshots = snapshots.select(*DUES_REQUIRED, F.col("extracted_at").alias("_arrived"))
    held = F.col("lan").isNotNull() & in_any("due_date")
    ends = snapshots.select("lan", "due_id", "due_date", "_arrived", next_export.alias("_next")).where(held & F.col("_next").isNotNull())
    ends = ends.select("lan", "due_id", "due_date", F.col("_next").alias("_arrived"), F.lit(True).alias("_is_end"))

    def split_known(rows: DataFrame) -> DataFrame:
        """Snapshots copied into the windows at whose end they were the latest known."""
        history = slice_window(["lan", "due_date", "due_id"], [F.col("_arrived"), F.col("_is_end").asc_nulls_last()])
        rows = rows.withColumn("_replaced", F.lead("_arrived").over(history)).where("_is_end is null")
        return rows.select(F.inline(known_windows), *rows.drop("_arrived", "_replaced", "_is_end").columns)

    dues = core.enrich_dues(
        snapshots.where(held).unionByName(ends, allowMissingColumns=True),
        keys=("window_key", "lan"),
        hot_source=core.due_times(spark, folder),
        split=split_known,
        all_keyed=True,
    )
    contacts = tables.read_contacts(spark, folder).select(*core.CONTACT_ROLLUP_COLUMNS, F.col("loaded_at").alias("_arrived"))

    def first_delivery(rows: DataFrame) -> DataFrame:
        """Repeated deliveries are copies, known from the first one on."""
        return rows.groupBy(*[c for c in rows.columns if c != "_arrived"]).agg(F.min("_arrived").alias("_arrived"))

    contacts = core.group_gaps_by_loan(
        contacts.where(F.col("lan").isNotNull() & in_any("created_at")),
        [(w, arrived("created_at", w)) for w in window_structs()],
        merge=first_delivery,
        hot_source=core.contact_times(spark, folder),
    )
    outcomes = tables.read_outcomes(spark, folder).select(
        "lan", F.least("default_date", "write_off_date").cast("date").alias("_outcome")
    )
    features = join_loans(outcomes, dues_rollup(dues, WINDOW_KEYS), *[contact_rollup(part, WINDOW_KEYS) for part in contacts])
    after = F.date_diff("_outcome", "window_end")
    labelled = features.where(after.isNull() | (after > 0))
    return labelled.select(
        *features.drop("_outcome").columns, F.coalesce((after <= horizon_days).cast("int"), F.lit(0)).alias("defaulted")
    )


# -- window summaries ----------------------------------------------------------


def streak_length_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many pay-later streaks of each length there are across all loans."""
    enriched = core.enrich_dues(
        core.current_dues(spark, folder).select("due_id", "lan", "due_date", "due_level_tenor_type"),
        hot_source=core.due_times(spark, folder),
    )
    ends = enriched.where((F.col("is_pl_streak_end") == 1) & F.col("lan").isNotNull())
    return ends.groupBy(F.col("current_pl_streak").cast("long").alias("streak_length")).agg(
        F.count(F.lit(1)).alias("streaks")
    )


def approx_distinct_loans_by_window(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per window: estimated distinct loans with dues and loans contacted
    (HyperLogLog++, relative standard deviation ``rsd``)."""
    dues = split_dues(core.current_dues(spark, folder).select("due_id", "lan", "due_date"))
    contacts = split_contacts(core.current_contacts(spark, folder, ["contact_id", "lan", "created_at"]))
    d = dues.groupBy(*WINDOW_COLUMNS).agg(F.approx_count_distinct("lan", rsd).alias("loans_with_dues"))
    c = contacts.groupBy(*WINDOW_COLUMNS).agg(F.approx_count_distinct("lan", rsd).alias("loans_contacted"))
    out = training_windows(spark).join(F.broadcast(d), WINDOW_COLUMNS, "left").join(F.broadcast(c), WINDOW_COLUMNS, "left")
    return out.select(
        *WINDOW_COLUMNS,
        F.coalesce("loans_with_dues", F.lit(0)).cast("double").alias("loans_with_dues"),
        F.coalesce("loans_contacted", F.lit(0)).cast("double").alias("loans_contacted"),
    )


def approx_contact_gap_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per channel: exact number of same-channel gaps and approximate 50th,
    90th and 99th percentiles (rank error at most 1/``accuracy``)."""
    from repayflow.schemas import CHANNEL_GAPS

    gaps = core.add_gaps(
        core.current_contacts(spark, folder, ["contact_id", "lan", "created_at", "type"]),
        hot_source=core.contact_times(spark, folder),
    )
    own_gap = F.coalesce(*[F.when(F.col("type") == label, F.col(col)) for label, col in CHANNEL_GAPS.items()])
    rows = gaps.select("type", own_gap.alias("gap")).where(F.col("gap").isNotNull())
    q = F.percentile_approx("gap", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("type").agg(F.count(F.lit(1)).alias("gaps"), q.alias("_q"))
    return out.select(
        "type",
        "gaps",
        F.col("_q")[0].cast("long").alias("q50"),
        F.col("_q")[1].cast("long").alias("q90"),
        F.col("_q")[2].cast("long").alias("q99"),
    )
