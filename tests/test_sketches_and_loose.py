"""Sketch-based jobs meet their error bounds; the loose date repair equals a brute-force fill."""

from __future__ import annotations

import csv
import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests import brute_force as bf
from tickwright import jobs


@pytest.fixture(scope="module")
def analysis(spark, sf001):
    rows = jobs.analyze_years(spark, sf001).select("ANNEE", "CODE", "CLOTURE").collect()
    by_year = defaultdict(list)
    for r in rows:
        by_year[r.ANNEE].append(r)
    return by_year


def _within_rank(values, q, p):
    n = len(values)
    below = sum(v < q for v in values)
    at_most = sum(v <= q for v in values)
    return q in values and below <= math.ceil(p * n + 0.01 * n) and at_most >= math.floor(p * n - 0.01 * n)


def test_approx_yearly_quantiles_rank_bound(spark, sf001, analysis):
    got = {r.ANNEE: r for r in jobs.approx_yearly_close_quantiles(spark, sf001).collect()}
    assert set(got) == set(analysis)
    for year, rows in analysis.items():
        values = [r.CLOTURE for r in rows]
        for p, q in ((0.25, got[year].q1), (0.5, got[year].median), (0.75, got[year].q3)):
            assert _within_rank(values, q, p)


def test_approx_box_whiskers_exact_for_returned_quartiles(spark, sf001, analysis):
    for r in jobs.approx_yearly_box_stats(spark, sf001).collect():
        values = [x.CLOTURE for x in analysis[r.ANNEE]]
        iqr = r.q3 - r.q1
        hi = max(v for v in values if v <= r.q3 + 1.5 * iqr)
        lo = min(v for v in values if v >= r.q1 - 1.5 * iqr)
        assert r.whisker_high == (r.q3 if hi < r.q3 else hi)
        assert r.whisker_low == (r.q1 if lo > r.q1 else lo)
        assert r.outliers == sum(v < r.whisker_low or v > r.whisker_high for v in values)


def test_approx_distinct_codes_within_bound(spark, sf001, analysis):
    for r in jobs.approx_distinct_codes_per_year(spark, sf001).collect():
        exact = len({x.CODE for x in analysis[r.ANNEE]})
        tolerance = 1 if exact < 20 else 0.05 * exact
        assert abs(r.distinct_codes_estimate - exact) <= tolerance


def test_approx_close_quartiles_rank_bound(spark, sf001):
    values = [r.CLOTURE for r in jobs.profile_close_prices(spark, sf001).select("CLOTURE").collect()]
    q = jobs.approx_close_quartiles(spark, sf001).first()
    for p, v in ((0.25, q.q1), (0.5, q.median), (0.75, q.q3)):
        assert _within_rank(values, v, p)


def test_frequent_codes_bounds(spark, sf001):
    quotes = pq.read_table(os.path.join(sf001, "daily_quotes.parquet"), columns=["CODE"]).column("CODE").to_pylist()
    n = len(quotes)
    counts = Counter(c for c in quotes if c is not None)
    got = {r.CODE: r.rows_estimate for r in jobs.approx_frequent_codes(spark, sf001).collect()}
    s = 0.001
    assert all(code in got for code, c in counts.items() if c >= s * n)
    assert all(counts[code] >= 0.9 * s * n for code in got)
    assert all(abs(got[code] - counts[code]) <= 0.1 * s * n for code in got)


def _decode_file(raw_lines):
    ok = True
    for b in raw_lines:
        try:
            b.decode("utf-8")
        except UnicodeDecodeError:
            ok = False
    enc = "utf-8" if ok else "latin-1"
    return [b.decode(enc) for b in raw_lines]


def _fields(line, sep):
    return next(csv.reader([line], delimiter=sep, quotechar='"', doublequote=True, strict=False))


def test_loose_dates_fill_like_brute_force(spark, sf001):
    lines = pq.read_table(os.path.join(sf001, "archive_lines.parquet")).to_pylist()
    files = {f["file_path"] for f in pq.read_table(os.path.join(sf001, "archive_files.parquet")).to_pylist()}
    by_file = defaultdict(list)
    for ln in lines:
        p = ln["file_path"]
        if p in files and (p.endswith(".txt") or p.endswith(".csv")):
            by_file[p].append((ln["line_no"], ln["raw"]))
    want = []
    for path, rows in by_file.items():
        rows.sort()
        texts = _decode_file([r[1] for r in rows])
        header = texts[0].removeprefix("\ufeff").removesuffix("\r")
        sep = next((s for s in (";", ",", "\t") if len(_fields(header, s)) > 1), None)
        if sep is None:
            continue
        cleaned = [h.strip().upper() for h in _fields(header, sep)]
        date_pos = next((i for i, h in enumerate(cleaned) if "DATE" in h or "SEANCE" in h), None)
        name_pos = next((i for i, h in enumerate(cleaned) if "VALEUR" in h), None)
        if date_pos is None or name_pos is None or date_pos == name_pos:
            continue
        parsed_rows = []
        for (line_no, _raw), text in zip(rows[1:], texts[1:]):
            cells = _fields(text.removesuffix("\r"), sep) if text.removesuffix("\r") else [""]
            if len(cells) > len(cleaned):
                continue
            cell = cells[date_pos] if date_pos < len(cells) else None
            cell = None if cell in ("", "NA", "N/A", "NULL", "NaN") else cell
            parsed_rows.append((line_no, cell, bf.month_first_datetime(cell)))
        first = next((v for _, _, v in parsed_rows if v is not None), None)
        last = None
        for line_no, cell, v in parsed_rows:
            last = v if v is not None else last
            want.append((path, line_no, cell, v if v is not None else (last if last is not None else first)))
    got = jobs.loose_session_dates(spark, sf001).select("file_path", "line_no", "seance_orig", "seance").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
