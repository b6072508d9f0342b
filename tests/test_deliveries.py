"""Deliveries of the archive and the exported history, compared with reference SQL over rows
that plain Python read from the same archive, and with small cases made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute_force as bf
from tests.conftest import rows_of
from tickwright import jobs
from tickwright.operators import clean, deliveries
from tickwright.plans.quarantine import quarantine_quotes
from tickwright.schema import QUOTE_COLUMNS, QUOTE_SCHEMA


@pytest.fixture(scope="module")
def duck(sf001):
    files, lines = (pq.read_table(os.path.join(sf001, f"archive_{t}.parquet")) for t in ("files", "lines"))
    quotes = [(path, no, *row) for path, no, _, _, row, _ in bf.read_archive(files.to_pylist(), lines.to_pylist()) if row]
    extracted = pd.DataFrame(quotes, columns=["file_path", "line_no", *QUOTE_COLUMNS])
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("rows", extracted)
    con.register("archive_files", files)
    con.execute(f"CREATE VIEW daily_quotes AS SELECT * FROM read_parquet('{sf001}/daily_quotes.parquet')")
    strip = ", ".join(f"{clean._strip_sql(c)} AS {c}" for c in ("GROUPE", "CODE", "VALEUR"))
    con.execute(f"""
        CREATE TABLE extracted AS SELECT file_path, line_no::BIGINT AS line_no, SEANCE::DATE AS SEANCE, * EXCLUDE (file_path, line_no, SEANCE)
        REPLACE ({", ".join(f"CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END AS {c}" for c in ("OUVERTURE", "CLOTURE", "PLUS_BAS", "PLUS_HAUT", "CAPITAUX"))})
        FROM rows""")
    con.execute(f"CREATE TABLE delivered AS SELECT e.* REPLACE ({strip}), modified_at FROM extracted e JOIN archive_files USING (file_path) WHERE CODE IS NOT NULL AND VALEUR IS NOT NULL")
    con.execute(f"CREATE TABLE consolidated AS SELECT * REPLACE ({strip}) FROM (SELECT DISTINCT {', '.join(QUOTE_COLUMNS)} FROM extracted WHERE CODE IS NOT NULL AND VALEUR IS NOT NULL)")
    con.execute(f"CREATE TABLE history AS SELECT * REPLACE ({strip}) FROM ({clean.LOAD_QUOTE_HISTORY_SQL}) WHERE SEANCE IS NOT NULL")
    yield con
    con.close()


@pytest.mark.parametrize("name", ["latest_delivered_quotes", "quote_revisions", "archive_history_overlap", "complete_quote_history"])
def test_job_matches_reference_sql(spark, sf001, duck, name):
    got = getattr(jobs, name)(spark, sf001)
    want = duck.execute(getattr(deliveries, f"{name.upper()}_SQL")).fetchall()
    assert want and rows_of(got.collect()) == rows_of(want)


def test_laws_between_the_jobs(spark, sf001):
    key = ["SEANCE", "CODE"]
    consolidated = jobs.consolidate_archive(spark, sf001).persist()
    latest = jobs.latest_delivered_quotes(spark, sf001).persist()
    assert set(map(tuple, latest.select(key).collect())) == set(map(tuple, consolidated.select(key).collect()))
    overlap = jobs.archive_history_overlap(spark, sf001).agg(F.sum("archive_rows"), F.sum("history_rows")).first()
    assert overlap[0] == consolidated.count()
    last = jobs.quote_revisions(spark, sf001).groupBy(key).agg(F.max_by("new_close", "revision").alias("last"))
    assert last.join(latest, key).where("last <> CLOTURE").count() == 0
    for table in (consolidated, latest):
        table.unpersist()


DAY = dt.date(2020, 1, 2)


def _quote(path, line_no, close, name="A", **other):
    row = dict.fromkeys(QUOTE_COLUMNS) | {"SEANCE": DAY, "CODE": "X", "VALEUR": name, "CLOTURE": close, "QUANTITE_NEGOCIEE": 0, "NB_TRANSACTION": 0}
    return {"file_path": path, "line_no": line_no, **row, **other}


def _quotes(spark, rows):
    schema = "file_path string, line_no long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in QUOTE_SCHEMA.fields)
    return spark.createDataFrame([tuple(r.values()) for r in rows], schema)


def test_a_close_beats_a_later_delivery_without_one(spark):
    rows = [_quote("a", 1, 5.0), _quote("a", 2, 6.0), _quote("b", 1, 5.0), _quote("c", 1, 6.0), _quote("d", 9, 0.0), _quote("e", 1, None), _quote("e", 2, 7.0, name=None)]
    times = [(p, dt.datetime(2021, 1, 1 + i)) for i, p in enumerate("abcde")]
    files = spark.createDataFrame(times, "file_path string, modified_at timestamp")
    delivered = deliveries.delivered_quotes(_quotes(spark, rows), files)
    best = deliveries.latest_delivered_quotes(delivered).collect()
    assert [(r.file_path, r.line_no, r.CLOTURE, r.files, r.closes) for r in best] == [("c", 1, 6.0, 5, 2)]
    steps = deliveries.quote_revisions(delivered).sort("revision").collect()
    assert [(r.revision, r.file_path, r.old_close, r.new_close) for r in steps] == [(1, "b", 6.0, 5.0), (2, "c", 5.0, 6.0)]
    assert deliveries.latest_delivered_quotes(delivered.limit(0)).count() == 0


def test_contradicting_prices_are_set_apart(spark, tmp_path):
    prices = ["OUVERTURE", "CLOTURE", "PLUS_BAS", "PLUS_HAUT"]
    cases = [
        ((1.0, 1.0, 1.0, 1.0), None),
        ((None, 2.0, 0.0, 1.0), (False, False, True)),
        ((5.0, 2.0, 3.0, 1.0), (True, True, True)),
        ((0.0, 0.5, None, 1.0), None),
        ((0.9, 1.0, 1.0, 2.0), (False, True, False)),
    ]
    rows = _quotes(spark, [_quote("a", i, None, **dict(zip(prices, values))) for i, (values, _) in enumerate(cases)])
    found = quarantine_quotes(rows.unionByName(rows), f"{tmp_path}/run")
    got = sorted((r.line_no, (r.low_above_high, r.open_outside, r.close_outside)) for r in found.quarantined.collect())
    assert got == sorted(2 * [(i, flags) for i, (_, flags) in enumerate(cases) if flags])
    assert found.passed.columns == rows.columns and found.passed.count() == 4
    empty = quarantine_quotes(rows.limit(0), f"{tmp_path}/empty")
    assert empty.passed.count() == empty.quarantined.count() == 0
