"""The jobs that show single steps of reading an archive, on two files made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickwright import jobs
from tickwright.plans.consolidate import NoRowsExtracted, extract_archive
from tickwright.schema import LAYOUT_CSV, LAYOUT_LEGACY, LAYOUT_REVISED
from tickwright.sources import archive, tables
from tickwright.sources.archive import NoSourceFiles

BULLETIN = "SEANCE GROUPE CODE VALEUR\n05/01/2015 11 X9 OMEGA 1,5 2,5 1,0 3,0 10 2 25,0\nnotes"
EXPORT = 'Date;Code valeur;Valeur;Close;Volume\n05/01/2022;X1;ACME;"1,5";7\n6/1/22;X2;BETA;0;N/A\n07/01/2022;X3;G; .5 ;12.9'


def write_archive(spark, folder, files):
    listing = [(name, dt.datetime(2023, 1, 1)) for name in files]
    lines = [(name, i, bytearray(line.encode())) for name, text in files.items() for i, line in enumerate(text.split("\n"), 1)]
    spark.createDataFrame(listing, "file_path string, modified_at timestamp").write.parquet(f"{folder}/archive_files.parquet")
    spark.createDataFrame(lines, "file_path string, line_no long, raw binary").write.parquet(f"{folder}/archive_lines.parquet")
    return str(folder)


def test_single_steps(spark, tmp_path):
    data_dir = write_archive(spark, tmp_path, {"a_2015.txt": BULLETIN, "b_2022.csv": EXPORT, "c.pdf": "no"})

    def rows(job):
        return {tuple(r) for r in job(spark, data_dir).collect()}

    assert {r[0] for r in rows(jobs.list_sources)} == {"a_2015.txt", "b_2022.csv"}
    assert rows(jobs.filter_data_lines) == {("a_2015.txt", 2, "legacy", "05/01/2015", BULLETIN.split("\n")[1])}
    dialect = jobs.detect_file_dialects(spark, data_dir).first()
    assert (dialect.encoding, dialect.separator, dialect.columns) == ("UTF-8", ";", 5)
    assert [r.target for r in jobs.map_csv_headers(spark, data_dir).sort("position").collect()] == ["SEANCE", "CODE", "VALEUR", "CLOTURE", "QUANTITE_NEGOCIEE"]
    cells = {("1,5", None, 0), ("0", 0.0, 0), (" .5 ", 0.5, 0), ("7", 7.0, 7), ("N/A", None, 0), ("12.9", 12.9, 12)}
    assert rows(jobs.coerce_csv_numbers) == cells
    assert {("1,5", 1.5, 1), ("25,0", 25.0, 25), ("OMEGA", None, 0)} <= rows(jobs.parse_text_numbers)
    assert rows(jobs.detect_loose_key_columns) == {("b_2022.csv", "DATE", "CODE VALEUR", True)}


def test_an_archive_without_quotes_fails(spark, tmp_path):
    with pytest.raises(NoRowsExtracted):
        jobs.consolidate_archive(spark, write_archive(spark, tmp_path / "a", {"a_2015.txt": "notes"}))
    with pytest.raises(NoSourceFiles):
        jobs.consolidate_archive(spark, write_archive(spark, tmp_path / "b", {"a.pdf": "notes"}))


def test_reading_bulletins_stays_compilable(spark, tmp_path):
    """The JVM never compiles a method of more than 8,000 bytes, which makes each line several times as slow."""
    data_dir = write_archive(spark, tmp_path, {"a_2015.txt": BULLETIN, "b_2022.csv": EXPORT})
    routes = archive.route_sources(tables.archive_files(spark, data_dir)).where(F.col("layout") != LAYOUT_CSV)
    quotes = extract_archive(routes, tables.archive_lines(spark, data_dir)).quotes([LAYOUT_LEGACY, LAYOUT_REVISED])
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        stages = quotes._jdf.queryExecution().debug().codegenToSeq()
        sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sizes and max(sizes) <= 8000
