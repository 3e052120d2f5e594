"""Secrets in every version of every text, found through an incremental blob ledger.

A text is addressed by the digest of its content, so a text that occurs under
many paths or in many versions is one blob.  The ledger records which rules, in
which version, have scanned which blob.  A scan reads only the blobs with a rule
they have not met, appends to the ledger, and joins the findings back to every
path.  Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repayflow.llm.storage import stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, the group that is measured and its least length.

    Matches are taken from the left without overlap; one that is too short is
    dropped and its text is not searched again.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def tag(self) -> str:
        return f"{self.kind}@{self.version}"


#: Runs cannot overlap or be retried, so their least length can stand in the pattern.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
LEDGER_COLUMNS = "blob string, tags array<string>, spans array<struct<start:int,rank:int,kind:string,end:int>>"


def _places(text: Column, rule: Rule, rank: int, matches: Column) -> Column:
    """Where the matches lie: the texts between them give their positions."""
    between = F.transform(F.split(text, rule.pattern, -1), F.char_length)
    parts = F.arrays_zip(
        F.transform(matches, F.char_length).alias("size"),
        F.transform(matches, lambda m: F.char_length(F.regexp_extract(m, rule.pattern, rule.group))).alias("measured"),
        F.slice(between, 1, F.size(matches)).alias("gap"),
    )
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + part["size"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        found = F.when(part["measured"] >= rule.least, F.array_append(state["found"], span)).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(F.size(matches) > 0, F.aggregate(parts, start, add, lambda s: s["found"])).otherwise(none)


def _scan(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Applies to each blob the rules that are not among its ``seen`` ones."""
    unseen = {r.tag: ~F.array_contains("seen", r.tag) for r in rules}
    matched = blobs.select(
        "blob", "seen", "text",
        *(F.when(unseen[r.tag], F.regexp_extract_all("text", F.lit(r.pattern), F.lit(0))).otherwise(F.array().cast("array<string>")).alias(r.kind) for r in rules),
    )
    spans = F.concat(*(_places(F.col("text"), r, i, F.col(r.kind)) for i, r in enumerate(rules)))
    tags = F.filter(F.array(*(F.lit(r.tag) for r in rules)), lambda t: ~F.array_contains("seen", t))
    return matched.select("blob", tags.alias("tags"), F.array_sort(spans).alias("spans"))


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(LEDGER_COLUMNS).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_COLUMNS)


def find_secrets(texts: DataFrame, text: Column, rules: tuple[Rule, ...] = RULES, ledger: str | None = None) -> DataFrame:
    """Findings per distinct text: ``blob`` and ``spans``, only for texts that have any.

    ``ledger`` is a folder that later scans continue; without it a new one is
    made.  Spans are ordered by start, then rule, and count in characters.
    """
    spark = texts.sparkSession
    blobs = texts.select(F.sha2(text, 256).alias("blob"), text.alias("text")).where("text <> ''").distinct()
    none = F.array().cast("array<string>")
    if ledger is None:
        blobs = blobs.withColumn("seen", none)
        known = stored(_scan(blobs, rules), "secret-ledger")
    else:
        met = _ledger(spark, ledger).groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("tags"))).alias("seen"))
        blobs = blobs.join(met, "blob", "left").withColumn("seen", F.coalesce("seen", none))
        wanted = F.array(*(F.lit(r.tag) for r in rules))
        fresh = stored(_scan(blobs.where(F.size(F.array_except(wanted, "seen")) > 0), rules), "secret-scan")
        fresh.write.mode("append").parquet(ledger)
        known = _ledger(spark, ledger)
    kinds = [r.kind for r in rules]
    current = F.array(*(F.lit(r.tag) for r in rules))
    found = known.where(F.size("spans") > 0).withColumn("tags", F.array_intersect("tags", current))
    found = found.withColumn("spans", F.filter("spans", lambda s: F.exists("tags", lambda t: F.substring_index(t, "@", 1) == s["kind"]) & s["kind"].isin(kinds)))
    if ledger is not None:
        found = found.groupBy("blob").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"))
    return found.where(F.size("spans") > 0).select("blob", "spans")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES, ledger: str | None = None) -> DataFrame:
    """One row per document (a path or version): counts per kind and all spans.

    Columns: ``id_col``, ``n_<kind>`` for each rule, ``base_sha256`` (digest of
    ``spans``) and ``spans`` (kind:start:end, comma-joined; end exclusive).  A null
    text is empty; repeated rows and null ids keep their rows; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = find_secrets(docs, text, rules, ledger)
    rows = docs.select(F.col(id_col).alias("id"), F.sha2(text, 256).alias("blob")).join(found, "blob", "left")
    spans = F.coalesce(F.col("spans"), F.array().cast(found.schema["spans"].dataType))
    counts = [_count(spans, r.kind).alias(f"n_{r.kind}") for r in rules]
    return rows.select(F.col("id").alias(id_col), *counts, F.sha2(_joined(spans), 256).alias("base_sha256"), _joined(spans).alias("spans"))


def redact_secrets(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES, mark: str = "[secret]", ledger: str | None = None) -> DataFrame:
    """The documents with every secret in their texts replaced by ``mark``.

    All rows and columns are kept; texts without secrets (and null ones) are unchanged.
    """
    found = find_secrets(docs, F.coalesce(F.col(text_col), F.lit("")), rules, ledger).withColumnRenamed("blob", "address")
    rows = docs.select(F.struct("*").alias("row"), F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("address")).join(found, "address", "left")
    text = F.col("row")[text_col]

    def cut(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        apart = span["start"] >= state["at"]
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(apart, F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("spans", start, cut, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))
    clean = F.when(F.col("spans").isNull(), text).otherwise(clean)
    return rows.select(*(clean.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every text of the ``documents`` table."""
    return scan_secrets(spark.read.parquet(f"{tables}/documents.parquet"))
