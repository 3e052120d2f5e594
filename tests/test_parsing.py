"""Tolerant text parsing: the accepted date layouts and number/flag rules."""

import datetime as dt

import pytest

from repayflow.functions.parsing import parse_decimal, parse_flag, parse_mixed_timestamp, parse_whole

CASES = {
    "2023-09-05": dt.datetime(2023, 9, 5),
    "09/05/2023": dt.datetime(2023, 9, 5),
    "5 Sep 2023": dt.datetime(2023, 9, 5),
    "Sep 5, 2023": dt.datetime(2023, 9, 5),
    "SEP 5, 2023": dt.datetime(2023, 9, 5),
    "20230905": dt.datetime(2023, 9, 5),
    "2023/09/05": dt.datetime(2023, 9, 5),
    "2023/9/5": dt.datetime(2023, 9, 5),
    " 2024-08-11 ": dt.datetime(2024, 8, 11),
    "25/12/2023": dt.datetime(2023, 12, 25),
    "3/10/2024 2:30": dt.datetime(2024, 3, 10, 2, 30),
    "3/5/2024 9:05:07": dt.datetime(2024, 3, 5, 9, 5, 7),
    "2024-03-05T10:15:00": dt.datetime(2024, 3, 5, 10, 15),
    "2024-03-05 10:15": dt.datetime(2024, 3, 5, 10, 15),
    "\t2024-03-05\r\n": dt.datetime(2024, 3, 5),
    "2024-01-01 10:15:60": None,
    "2023-02-30": None,
    "13/13/2023": None,
    "junk": None,
    "": None,
    "NaN": None,
    "N/A": None,
    None: None,
}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_layouts_ignore_the_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(k,) for k in CASES], "s string")
        got = {r.s: r.t for r in df.select("s", parse_mixed_timestamp("s").alias("t")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == CASES


def test_numbers_and_flags(spark):
    rows = ["1", "1.0", " 12 ", "#VALUE!", "NaN", "0.0", "2", "12.5", None, "3100900000002589",
            "12.9999999", "0.0000001", "12d", "1.5f", "inf", "\t7\n", "1e3", ".5", "-3.", "1e999", "-1e999"]
    df = spark.createDataFrame([(v,) for v in rows], "s string")
    out = df.select(
        "s", parse_whole("s").alias("w"), parse_flag("s").alias("f"), parse_decimal("s").alias("d")
    ).collect()
    got = {r.s: (r.w, r.f, r.d) for r in out}
    assert got["1.0"] == (1, 1, 1.0)
    assert got[" 12 "] == (12, None, 12.0)
    assert got["#VALUE!"] == (None, None, None)
    assert got["NaN"] == (None, None, None)
    assert got["0.0"] == (0, 0, 0.0)
    assert got["2"] == (2, None, 2.0)
    assert got["12.5"] == (None, None, 12.5)
    assert got["3100900000002589"][0] == 3100900000002589
    assert got["12.9999999"] == (None, None, 12.9999999) and got["0.0000001"][:2] == (None, None)
    assert got["12d"] == got["1.5f"] == got["inf"] == got["1e999"] == got["-1e999"] == (None, None, None)
    assert got["\t7\n"] == (7, None, 7.0) and got["-3."] == (-3, None, -3.0)
    assert got["1e3"][2] == 1000.0 and got[".5"] == (None, None, 0.5)
