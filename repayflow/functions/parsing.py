"""Tolerant parsing of hand-made CSV text: missing tokens, numbers, flags, dates.

Everything here is a built-in Spark SQL expression (regular expressions and
``try_`` casts), so parsing runs in the JVM at scan speed with no Python UDF.
Each parser is one SQL expression template applied to a column name, which
keeps plan construction cheap even for wide uploads.  Timestamps are built
from their parts, so no session time zone ever applies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text that means "no value" in uploaded files, compared after trimming.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None", "<NA>", "#N/A"]

# English month abbreviations, January first; matched case-insensitively.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# Accepted date layouts (after trimming).  Times are H:mm or H:mm:ss.
_TIME = r"(\d{1,2}):(\d{2})(?::(\d{2}))?"
ISO_DATE = r"^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T]" + _TIME + r")?$"
SLASH_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?: " + _TIME + r")?$"
DAY_MONTH_NAME = r"^(\d{1,2}) ([A-Za-z]{3}) (\d{4})$"
MONTH_NAME_DAY = r"^([A-Za-z]{3}) (\d{1,2}), (\d{4})$"
COMPACT_DATE = r"^(\d{4})(\d{2})(\d{2})$"
YEAR_SLASH_DATE = r"^(\d{4})/(\d{1,2})/(\d{1,2})$"

# A value without the white space around it: spaces, tabs, line breaks, no-break spaces.
_TRIMMED = r"btrim({c}, ' \t\n\r\u000b\u000c\u00a0')"
# Numbers as people write them; anything else, such as 12d or inf, is no number.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
WHOLE_TEXT = r"^[+-]?[0-9]+([.]0*)?$"

_TOKENS = ", ".join(f"'{t}'" for t in MISSING_TOKENS)
_MONTH_MAP = "map(" + ", ".join(f"'{m}', {i + 1}" for i, m in enumerate(MONTH_ABBREVIATIONS)) + ")"

_MISSING = "({c} IS NULL OR {t} IN (" + _TOKENS + "))"
# A number too large for a double, such as 1e999, would be read as infinite.
_DOUBLE = f"CASE WHEN {{t}} RLIKE '{DECIMAL_TEXT}' AND abs(try_cast({{t}} AS DOUBLE)) < double('Infinity') THEN try_cast({{t}} AS DOUBLE) END"


_DIGITS = r"regexp_extract_all({t}, r'(\d+)', 1)"


def _n(i: int) -> str:
    return f"try_cast(try_element_at({{digits}}, {i}) AS INT)"


def _stamp(y: str, m: str, d: str, h: str = "0", mi: str = "0", s: str = "0") -> str:
    # Second 60 is no time of day, though the function would carry it over.
    return f"try_make_timestamp_ntz({y}, {m}, {d}, coalesce({h}, 0), coalesce({mi}, 0), CAST(nullif(coalesce({s}, 0), 60) AS DECIMAL(16,6)))"


_NAMED_MONTH = f"try_element_at({_MONTH_MAP}, lower(regexp_extract({{t}}, r'([A-Za-z]{{{{3}}}})', 1)))"

_DATE = (
    "CASE WHEN {missing} THEN CAST(NULL AS TIMESTAMP_NTZ)"
    f" WHEN {{t}} RLIKE r'{ISO_DATE}' THEN {_stamp(_n(1), _n(2), _n(3), _n(4), _n(5), _n(6))}"
    f" WHEN {{t}} RLIKE r'{SLASH_DATE}' THEN coalesce("
    f"{_stamp(_n(3), _n(1), _n(2), _n(4), _n(5), _n(6))}, {_stamp(_n(3), _n(2), _n(1), _n(4), _n(5), _n(6))})"
    f" WHEN {{t}} RLIKE r'{DAY_MONTH_NAME}' OR {{t}} RLIKE r'{MONTH_NAME_DAY}'"
    f" THEN {_stamp(_n(2), _NAMED_MONTH, _n(1))}"
    f" WHEN {{t}} RLIKE r'{COMPACT_DATE}' THEN "
    + _stamp(
        "try_cast(substring({t}, 1, 4) AS INT)",
        "try_cast(substring({t}, 5, 2) AS INT)",
        "try_cast(substring({t}, 7, 2) AS INT)",
    )
    + f" WHEN {{t}} RLIKE r'{YEAR_SLASH_DATE}' THEN {_stamp(_n(1), _n(2), _n(3))}"
    + " END"
)


def _sql(template: str, name: str, digits: str | None = None) -> Column:
    c = f"`{name}`"
    trimmed = _TRIMMED.replace("{c}", c)
    missing = _MISSING.replace("{t}", trimmed).replace("{c}", c)
    text = template.replace("{digits}", f"`{digits}`" if digits else _DIGITS)
    return F.expr(text.replace("{missing}", missing).replace("{t}", trimmed).replace("{c}", c).replace("{{", "{").replace("}}", "}"))


def is_missing_text(name: str) -> Column:
    """True where the text is null or, once trimmed, one of the missing tokens."""
    return _sql("{missing}", name)


def text_or_null(name: str) -> Column:
    """Text kept exactly as given, except that missing tokens become null."""
    return _sql("CASE WHEN {missing} THEN CAST(NULL AS STRING) ELSE {c} END", name)


def parse_whole(name: str, to: str = "bigint") -> Column:
    """A whole number (surrounding spaces ignored; ``12.0`` counts), else null."""
    return _sql(f"CASE WHEN {{t}} RLIKE '{WHOLE_TEXT}' THEN try_cast(substring_index({{t}}, '.', 1) AS {to}) END", name)


def parse_decimal(name: str) -> Column:
    """A decimal number (surrounding spaces ignored), else null; NaN is null."""
    return _sql(_DOUBLE, name)


def parse_flag(name: str) -> Column:
    """1 for a number equal to 1 (``1.0`` too), 0 for one equal to 0, else null."""
    v = f"({_DOUBLE})"
    return _sql(f"CAST(CASE WHEN {v} = 1 THEN 1 WHEN {v} = 0 THEN 0 END AS INT)", name)


def parse_mixed_timestamp(name: str, data_type: str = "string") -> Column:
    """Date text whose layout varies by row, as a zone-less timestamp.

    Accepted (after trimming): ``yyyy-M-d`` with an optional `` ``/``T`` and
    ``H:mm[:ss]``; ``M/d/yyyy[ H:mm[:ss]]`` read month first, and day first
    only when month first is no valid date; ``d MMM yyyy``; ``MMM d, yyyy``;
    ``yyyyMMdd``; ``yyyy/M/d``.  Impossible dates, missing tokens and any
    other text give null.  Already-typed timestamp or date input passes
    through (pass its Spark type name as ``data_type``).
    """
    if data_type == "timestamp_ntz":
        return F.col(name)
    if data_type in ("timestamp", "date"):
        return F.col(name).cast("timestamp_ntz")
    return _sql(_DATE, name)


def parse_timestamp_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``df`` with each named text column replaced by its parsed timestamp
    (as ``parse_mixed_timestamp``).  The digit groups of each value are
    extracted once, in a projection of their own that Spark does not inline
    into the several layouts that read them."""
    text = [n for n in names if df.schema[n].dataType.typeName() == "string"]
    digits = {n: f"_digits_{i}" for i, n in enumerate(text)}
    pre = df.select("*", *[_sql(_DIGITS, n).alias(d) for n, d in digits.items()])
    cols = []
    for c in df.columns:
        if c in digits:
            cols.append(_sql(_DATE, c, digits[c]).alias(c))
        elif c in names:
            cols.append(parse_mixed_timestamp(c, df.schema[c].dataType.typeName()).alias(c))
        else:
            cols.append(F.col(c))
    return pre.select(*cols)
