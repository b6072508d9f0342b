"""Hand-derived cases for the parsing and cleaning rules (small made-up inputs)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickwright.functions.dates import month_first_datetime, session_date, slash_session_date, strict_dmy_date
from tickwright.functions.numbers import csv_float, csv_int, text_float, text_int
from tickwright.functions.paths import path_layout, path_year
from tickwright.operators import clean, delimited
from tickwright.plans import consolidate
from tickwright.sources.archive import route_sources
from tickwright.schema import RAW_QUOTE_SCHEMA

# Made-up bulletin lines exercising each rule of the two text layouts.
TEXT_LINES = [
    "SEANCE GROUPE CODE VALEUR",
    "----------",
    "<hr>",
    "Erreur 500",
    "02/01/2019 11 100010 ALPHA BANK 7,810 7,900 7,800 7,950 1200 14 9480,000",
    "3/1/19 11 100020 BETA 0.000 5.100 0 0.00 0 0 0",
    "04/01/2019 11 100030 GAMMA 0.000 0.000 0.000 0.000 50 1 10.0",
    "04/01/2019 12 100040 GROUPE DELTA 1.0 2.0 1.0 2.0 5 1 10.0",
    "04/01/2019 12 100050 FUND 21 1.0 2.0 3.0 4.0 5 6 7.0",
    "04/01/2019 12 100060 BOND 1234567 1.0 2.0 3.0 4.0 5 6 7.0",
    "04/01/2019 12 100070 1.0 2.0 3.0 4.0 5 6 7.0 8",
    "04/01/2019 11 100080 ETA 1.0 2.0 1.0 2.0 12,9 N/A 10.0 X",
    "04/01/2019 12 100090 SHORT 1.0 2.0 3.0",
    "31/02/2019 11 100100 ZETA 1.0 2.0 1.0 2.0 5 1 10.0",
]

LEGACY_EXPECTED = {
    "100010": ("ALPHA BANK", 7.81, 7.9, 7.8, 7.95, 1200, 14, 9480.0),
    "100020": ("BETA", None, 5.1, None, 0.0, 0, 0, None),
    "100030": ("GAMMA", None, None, None, None, 50, 1, 10.0),
    "100050": ("FUND", 21.0, 1.0, 2.0, 3.0, 4, 5, 6.0),
    "100060": ("BOND", 1234567.0, 1.0, 2.0, 3.0, 4, 5, 6.0),
    "100070": ("", 1.0, 2.0, 3.0, 4.0, 5, 6, 7.0),
    "100080": ("ETA", 1.0, 2.0, 1.0, 2.0, 12, 0, 10.0),
}
REVISED_EXPECTED = {
    "100010": LEGACY_EXPECTED["100010"],
    "100020": LEGACY_EXPECTED["100020"],
    "100040": ("GROUPE DELTA", 1.0, 2.0, 1.0, 2.0, 5, 1, 10.0),
    "100050": LEGACY_EXPECTED["100050"],
    "100060": ("BOND 1234567", 1.0, 2.0, 3.0, 4.0, 5, 6, 7.0),
    "100080": LEGACY_EXPECTED["100080"],
}


def _extract(spark, raw_lines):
    """Extract quotes from made-up lines given as (path, line_no, bytes)."""
    paths = sorted({p for p, _, _ in raw_lines})
    files = spark.createDataFrame([(p, dt.datetime(2024, 1, 1)) for p in paths], "file_path string, modified_at timestamp")
    lines = spark.createDataFrame(raw_lines, "file_path string, line_no bigint, raw binary")
    ex = consolidate.extract_archive(route_sources(files), lines)
    return ex, ex.extracted()


def _parse(spark, layout):
    path = "2015/bulletin.txt" if layout == "legacy" else "2019/bulletin.txt"
    rows = [(path, i + 1, bytearray(t.encode("utf-8"))) for i, t in enumerate(TEXT_LINES)]
    out = _extract(spark, rows)[1].collect()
    return {
        r.CODE: (r.VALEUR, r.OUVERTURE, r.CLOTURE, r.PLUS_BAS, r.PLUS_HAUT, r.QUANTITE_NEGOCIEE, r.NB_TRANSACTION, r.CAPITAUX)
        for r in out
    }


@pytest.mark.parametrize("layout,expected", [("legacy", LEGACY_EXPECTED), ("revised", REVISED_EXPECTED)])
def test_text_layouts(spark, layout, expected):
    assert _parse(spark, layout) == expected


DATE_CASES = [
    ("5/1/2022", dt.date(2022, 1, 5)),
    ("2022-1-5", dt.date(2022, 1, 5)),
    ("05-01-2022", dt.date(2022, 1, 5)),
    ("05-01-22", dt.date(2022, 1, 5)),
    ("5/1/25", dt.date(2025, 1, 5)),
    ("5/1/26", dt.date(1926, 1, 5)),
    ("12/25/2020", dt.date(2020, 12, 25)),
    ("20220105", dt.date(2022, 1, 5)),
    ("05/01/2022 00:00:00", dt.date(2022, 5, 1)),
    ("31/02/2020", None),
    ("junk", None),
    ("", None),
    (None, None),
]


def test_session_dates(spark):
    df = spark.createDataFrame([(v,) for v, _ in DATE_CASES], "s string")
    got = [r[0] for r in df.select(session_date(F.col("s"))).collect()]
    assert got == [d for _, d in DATE_CASES]


def test_slash_dates_agree_with_full_rule(spark):
    values = [f"{d}/{m}/{y}" for d in (1, 9, 12, 13, 25, 31) for m in (1, 2, 12, 13) for y in ("19", "26", "201", "2019", "0000")]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(session_date(F.col("s")), slash_session_date(F.col("s"))).collect()
    assert all(a == b for a, b in rows)


def test_strict_dates(spark):
    cases = [("4/3/2019", dt.date(2019, 3, 4)), ("12/01/1926", dt.date(1926, 1, 12)), ("31/02/2019", None),
             ("2019-03-04", None), ("N/A", None), ("00/00/0000", None), (" 4/3/2019", None)]
    df = spark.createDataFrame([(v,) for v, _ in cases], "s string")
    assert [r[0] for r in df.select(strict_dmy_date(F.col("s"))).collect()] == [d for _, d in cases]


def test_month_first_datetimes(spark):
    cases = [("03/01/2022", dt.datetime(2022, 3, 1)), ("31/01/2022 10:00", dt.datetime(2022, 1, 31, 10, 0)),
             ("2022/3/4 7:05:09", dt.datetime(2022, 3, 4, 7, 5, 9)), ("N/A", None)]
    df = spark.createDataFrame([(v,) for v, _ in cases], "s string")
    assert [r[0] for r in df.select(month_first_datetime(F.col("s"))).collect()] == [d for _, d in cases]


NUMBER_CASES = [
    # token, text float, text int, csv float, csv int
    ("7,810", 7.81, 7, None, 0),
    ("-12.9", -12.9, -12, -12.9, -12),
    ("0", None, 0, 0.0, 0),
    ("0.000", None, 0, 0.0, 0),
    ("0.00", 0.0, 0, 0.0, 0),
    ("1,234.5", None, 0, None, 0),
    ("N/A", None, 0, None, 0),
    ("1d", None, 0, None, 0),
    ("", None, 0, None, 0),
    ("1e999", None, 0, None, 0),
    ("NaN", None, 0, None, 0),
]


def test_number_rules(spark):
    df = spark.createDataFrame([(c[0],) for c in NUMBER_CASES], "t string")
    t = F.col("t")
    got = df.select(text_float(t), text_int(t), csv_float(t), csv_int(t)).collect()
    assert [tuple(r) for r in got] == [c[1:] for c in NUMBER_CASES]


PATH_CASES = [
    ("quotes_2017.txt", 2017, "legacy"),
    ("2017/export_2018.txt", 2018, "revised"),
    ("q_21.txt", 2021, "revised"),
    ("q_99.txt", 1999, "legacy"),
    ("quotes_2022.txt", 2022, "legacy"),
    ("12052018.txt", 2052, "legacy"),
    ("notes.txt", None, "legacy"),
    ("quotes_2019.csv", 2019, "csv"),
]


def test_path_rules(spark):
    df = spark.createDataFrame([(p,) for p, _, _ in PATH_CASES], "p string").withColumn("y", path_year(F.col("p")))
    got = df.select("y", path_layout(F.col("p"), F.col("y"))).collect()
    assert [tuple(r) for r in got] == [(y, lay) for _, y, lay in PATH_CASES]


def _csv_file(name, header, rows, sep=","):
    lines = [header] + rows
    return [(name, i + 1, bytearray(line.encode("utf-8"))) for i, line in enumerate(lines)]


def test_csv_headers_and_failures(spark):
    # Made-up exports: canonical, English, reordered, two closes, no date, one column.
    raw = (
        _csv_file("a.csv", "Date,Symbol,Company,Open,Close,Low,High,Volume", ["05/01/2022,X1,ACME,1.5,2.5,1.0,3.0,10"])
        + _csv_file("b.csv", "Close,Date,Symbol,Company", ["9.5,2022-01-06,X2,\"BETA, INC\""])
        + _csv_file("c.csv", "Date,Code,Name,Close,Adj Close", ["05/01/2022,X3,C,1,1"])
        + _csv_file("d.csv", "Séance;Code;Valeur", ["05/01/2022;X4;D"], sep=";")
        + _csv_file("e.csv", "CODE", ["X5"])
        + _csv_file("f.csv", "Date,Code,Name", ["05/01/2022,X6,F,extra", "05/01/2022,X7", "31/02/2022,X8,H"])
    )
    ex, extracted = _extract(spark, raw)
    failures = {r.file_path: r.failure for r in ex.csv_plans.collect()}
    assert failures["a.csv"] is None and failures["b.csv"] is None and failures["f.csv"] is None
    assert "CLOTURE" in failures["c.csv"]
    assert failures["d.csv"] == delimited.REASON_NO_DATE
    assert failures["e.csv"] == delimited.REASON_NO_SEPARATOR
    got = {r.CODE: r for r in extracted.collect()}
    assert set(got) == {"X1", "X2", "X7"}
    a = got["X1"]
    assert (a.SEANCE, a.VALEUR, a.OUVERTURE, a.CLOTURE, a.PLUS_BAS, a.PLUS_HAUT, a.QUANTITE_NEGOCIEE, a.NB_TRANSACTION, a.GROUPE, a.CAPITAUX) == (
        dt.date(2022, 1, 5), "ACME", 1.5, 2.5, 1.0, 3.0, 10, 0, None, None)
    assert (got["X2"].CLOTURE, got["X2"].VALEUR, got["X2"].SEANCE) == (9.5, "BETA, INC", dt.date(2022, 1, 6))
    assert got["X7"].VALEUR is None


def _quotes(spark, rows):
    return spark.createDataFrame(rows, RAW_QUOTE_SCHEMA)


def test_validation_keeps_padded_twins(spark):
    base = ["02/01/2019", "11", "C1", None, 1.0, 2.0, 1.0, 2.0, 5, 1, 10.0]
    names = ["A", "A", "A ", "", None]
    rows = [tuple(base[:3] + [n] + base[4:]) for n in names]
    got = sorted(r.VALEUR for r in clean.validate_quotes(_quotes(spark, rows)).collect())
    assert got == ["", "A", "A"]


def test_whitespace_run_matches_python_isspace(spark):
    from tickwright.functions.text import WHITESPACE, WHITESPACE_RUN

    chars = [chr(c) for c in range(0x3100) if not 0xD800 <= c <= 0xDFFF]
    df = spark.createDataFrame([(c,) for c in chars], "c string")
    got = {r.c for r in df.where(F.col("c").rlike("^" + WHITESPACE_RUN + "$")).collect()}
    assert got == set(WHITESPACE)
