"""The archive jobs agree, row for row, with plain-Python statements of the rules (sf0.01)."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests import brute_force as bf
from tests.conftest import rows_of
from tickwright import jobs


@pytest.fixture(scope="module")
def archive(sf001):
    files = pq.read_table(os.path.join(sf001, "archive_files.parquet")).to_pylist()
    lines = pq.read_table(os.path.join(sf001, "archive_lines.parquet")).to_pylist()
    return files, lines


@pytest.fixture(scope="module")
def read(archive):
    return list(bf.read_archive(*archive))


def test_extraction_matches_rules(spark, sf001, read):
    for job, layout in [(jobs.extract_legacy_quotes, "legacy"), (jobs.extract_revised_quotes, "revised"), (jobs.extract_csv_quotes, "csv")]:
        want = [(path, line_no, *row) for path, line_no, kind, _, row, _ in read if row and kind == layout]
        assert want and rows_of(job(spark, sf001).collect()) == rows_of(want)


def test_lost_lines_have_the_first_reason(spark, sf001, read):
    want = [(path, line_no, layout, reason, bytes(raw)) for path, line_no, layout, raw, _, reason in read if reason]
    got = [(r.file_path, r.line_no, r.layout, r.reason, bytes(r.raw)) for r in jobs.lost_quote_lines(spark, sf001).collect()]
    assert sorted(got) == sorted(want)
    assert {r[3] for r in got} == {"filtered", "date", "fields", "price", "file"}


def test_names_that_hold_a_number_are_recovered(spark, sf001, read):
    want = []
    for path, line_no, layout, raw, row, _ in read:
        if row and layout != "csv":
            again = bf.recovered_name(bf.decode_line(raw), layout)
            if again and again[3] != row[3]:
                want.append((path, line_no, *again))
    got = jobs.recover_shifted_quotes(spark, sf001).collect()
    assert want and rows_of(got) == rows_of(want)
    assert any(r.VALEUR.endswith(" 21") for r in got)


def test_decoded_lines_match_rules(spark, sf001, archive):
    files, lines = archive
    routes = bf.routes(files)
    want = [
        (ln["file_path"], ln["line_no"], bf.decode_line(ln["raw"]))
        for ln in lines
        if routes.get(ln["file_path"]) in ("legacy", "revised") and bf.decode_line(ln["raw"])
    ]
    got = jobs.decode_archive_lines(spark, sf001).collect()
    assert rows_of(got) == rows_of(want)


def test_ledger_law_and_audit(spark, sf001):
    ledger = jobs.ingest_ledger(spark, sf001).collect()
    unvalidated = jobs.consolidate_archive_unvalidated(spark, sf001).count()
    assert sum(r.rows for r in ledger) == unvalidated
    assert all((r.status == "processed") == (r.rows > 0) for r in ledger)
    assert all((r.reason is None) == (r.status == "processed") for r in ledger)
    audit = jobs.ingest_audit(spark, sf001).first()
    validated = jobs.consolidate_archive(spark, sf001).count()
    assert audit.rows_extracted == unvalidated
    assert audit.rows_after_cleaning == validated
    assert audit.rows_removed == unvalidated - validated
    assert audit.files_processed + audit.files_failed == len(ledger)


def test_export_round_trip(spark, sf001, tmp_path):
    for _ in range(2):  # an export can be repeated
        exported = jobs.export_consolidated_quotes(spark, sf001, str(tmp_path))
    direct = jobs.consolidate_archive(spark, sf001)
    rows = [(r.SEANCE, r.VALEUR) for r in direct.collect()]
    assert rows == sorted(rows)
    # The table is returned as it was written: in order, with nothing left to sort or shuffle.
    plan = direct._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Sort" not in plan
    assert Counter(map(tuple, exported.collect())) == Counter(map(tuple, direct.collect()))
