"""Personal data in whole texts: fixed patterns, extended by learned contexts.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
They are the seeds of a bootstrapping step: the words just before a seed form a
lexical pattern, and other identifier-like mentions are candidates.  Spark scores
the graph of patterns and instances in turns, a pattern by the instances it
introduces and an instance by its patterns.  Candidates behind patterns of high
confidence become findings too, and as known instances they teach further patterns
in the next turn.  Findings by pattern are always kept.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repayflow.llm.storage import stored
from repayflow.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
#: Distinct known values that a context must introduce, the confidence it needs, and the most turns of learning.
MIN_SEEDS, MIN_CONFIDENCE, ROUNDS = 5, 0.8, 10

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A run of digits matches from its first digit or not at all, so searches may skip inside it.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
#: Mentions that may be identifiers: groups of digits with single spaces between, and tokens.
_TOKEN = re.compile(r"[0-9(][0-9()./-]*+(?: [0-9(][0-9()./-]*+)++|[^\s,;<>\"'|]++")
#: They are if they hold so many digits, or are addresses with the sign or the word "at".
_DIGITS = range(5, 31)
_ADDRESS = re.compile(r"[^\W_](?:@|[\[({]at[\])}])[^\W_]", re.IGNORECASE)
_WORD = re.compile(r"[^\W\d_]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part, @ and dotted domain; each @ is tried once, so long runs cost linear time."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all personal data found by pattern, ordered."""
    spans = [(a, 0, b) for a, b in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
                spans.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                spans.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text) if "+" in text else ():
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _context(text: str, start: int) -> str:
    """The two words before a place and the sign that ends them, as a lexical pattern."""
    before = text[max(0, start - 48) : start]
    words = [w.lower() for w in _WORD.findall(before)[-2:]]
    return " ".join(words) + before.strip()[-1:] if words else ""


def mentions(text: str) -> tuple[list[dict], list[dict]]:
    """Spans by pattern, and all identifier-like mentions with context and digest of the value."""
    base = base_spans(text)
    found = [(a, b, KINDS[k]) for a, k, b in base]
    if _DIGIT.search(text) or _ADDRESS.search(text):
        taken = iter(sorted((a, b) for a, _, b in base))
        a, b = next(taken, (len(text), len(text)))
        for m in _TOKEN.finditer(text):
            while b <= m.start() and b < len(text):
                a, b = next(taken, (len(text), len(text)))
            if m.end() - m.start() >= 5 and m.end() <= a and (sum(map(str.isdigit, m[0])) in _DIGITS or _ADDRESS.search(m[0])):
                found.append((m.start(), m.end(), None))
    told = [
        {"pattern": c, "value": hashlib.blake2b(text[a:b].encode(), digest_size=8).digest(), "kind": kind, "start": a, "end": b}
        for a, b, kind in found
        if (c := _context(text, a))
    ]
    return [{"start": a, "rank": k, "kind": KINDS[k], "end": b} for a, k, b in base], told


_SPAN = pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int32())])
_MENTION = pa.struct([("pattern", pa.string()), ("value", pa.binary()), ("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, 1):
            found = [mentions(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([b for b, _ in found], pa.list_(_SPAN)), pa.array([m for _, m in found], pa.list_(_MENTION))],
                ["id", "base", "mentions"],
            )


def trusted_patterns(mentioned: DataFrame, min_seeds: int = MIN_SEEDS, min_confidence: float = MIN_CONFIDENCE, rounds: int = ROUNDS) -> DataFrame:
    """Contexts that introduce one kind of personal data: ``pattern``, ``kind``, ``confidence``.

    ``mentioned`` has ``pattern``, ``value`` and ``kind`` (null: a candidate).  A seed
    scores 1 for its kind, and a candidate as much as the best trusted pattern before it.
    A pattern's confidence is the mean score of its distinct instances; it is trusted if
    it passes both bounds.  Learning ends when a turn changes no score.
    """
    edges = stored(mentioned.groupBy("pattern", "value").agg(F.max("kind").alias("kind")), "context-graph")
    instances = edges.groupBy("pattern").agg(F.count("*").alias("instances"))
    seeds = edges.where("kind is not null").groupBy("value").agg(F.max("kind").alias("kind"), F.lit(1.0).alias("score"))
    unknown = edges.select("pattern", "value").join(seeds, "value", "left_anti")
    known, trusted, before = seeds, None, None
    for _ in range(rounds):
        scored = edges.select("pattern", "value").join(known, "value").groupBy("pattern", "kind").agg(F.count("*").alias("known"), F.sum("score").alias("score"))
        scored = scored.where(F.col("known") >= min_seeds).join(instances, "pattern").withColumn("confidence", F.col("score") / F.col("instances"))
        best = F.max(F.struct("confidence", "kind")).alias("best")
        trusted = scored.where(F.col("confidence") >= min_confidence).groupBy("pattern").agg(best).select("pattern", "best.kind", "best.confidence")
        trusted = stored(trusted, "trusted-contexts")
        now = trusted.agg(F.count("*"), F.round(F.sum("confidence"), 2)).first()
        if now == before or not now[0]:
            break
        before = now
        learned = unknown.join(trusted, "pattern").groupBy("value").agg(best).select("value", "best.kind", F.col("best.confidence").alias("score"))
        known = seeds.union(learned)
    return trusted


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_seeds: int = MIN_SEEDS, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """One row per document: counts per kind, digest of the pattern spans, and all spans.

    Columns: ``id_col``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``,
    ``base_sha256`` and ``spans`` (kind:start:end, comma-joined; counted in
    characters, end exclusive).  Counts and digest cover spans found by pattern;
    ``spans`` also holds those found by context.  A null text is empty; repeated
    rows and null ids keep their rows; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    span = "struct<start:int,rank:int,kind:string,end:int>"
    mention = "struct<pattern:string,value:binary,kind:string,start:int,end:int>"
    found = rows.mapInArrow(_scan, f"id {id_type}, base array<{span}>, mentions array<{mention}>")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "personal-data")
    mentioned = found.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    patterns = trusted_patterns(mentioned, min_seeds, min_confidence).select("pattern", F.col("kind").alias("learned"))
    new = F.struct("start", F.lit(len(KINDS)).alias("rank"), F.col("learned").alias("kind"), "end")
    extra = mentioned.where("kind is null").join(patterns, "pattern").groupBy("row").agg(F.collect_list(new).alias("extra"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    every = F.array_sort(F.concat("base", F.coalesce("extra", F.array().cast(f"array<{span}>"))))
    return found.join(extra, "row", "left").select(
        F.col("id").alias(id_col), *(count(k) for k in KINDS), F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(every).alias("spans")
    )


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every text of the ``documents`` table."""
    return find_personal_data(spark.read.parquet(f"{tables}/documents.parquet"))
