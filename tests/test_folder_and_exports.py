"""Folders of files in, CSV folders out, and the loose merge of hand-made files."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tickwright import jobs
from tickwright.schema import LAYOUT_LEGACY, QUOTE_SCHEMA
from tickwright.sources.csv_sink import read_csv, write_csv
from tickwright.sources.archive import NoSourceFiles
from tickwright.sources.folder import folder_files, folder_lines, import_folder

# Quotes made up for the tests.
BULLETIN = b"SEANCE GROUPE CODE VALEUR\r\n05/01/2015 11 ZX0000000001 SOCI\xc9T\xc9 A 1,5 2,5 1,0 3,0 10 2 25,0\r\n"
EXPORT = b"Date;Code;Valeur;Close;Close\n05/01/2022;X1;ACME;1.5;7\n;X2;BETA;2.5;\n06/01/2022;X3;;3.5;9\n"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tickwright-folder-")


def _write(root: str, files: dict[str, bytes]) -> None:
    for name, content in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(content)


@pytest.mark.parametrize("piece", [7, 4000, 1 << 20])
def test_every_line_of_a_folder_is_read_unchanged(spark, scratch, piece):
    size = 30 if piece == 7 else 3000
    files = {
        "long_2015.txt": b"".join(b"line %d\n" % i for i in range(size)) + b"\n\nlast",
        "_hidden/.deep/_c.txt": b"\xef\xbb\xbfmark\r\n\xc9\n",
        "été a+b%20/q 1.csv": b"\n",
        "one.txt": b"x" * 50,
        "empty.txt": b"",
        "notes.pdf": b"no\n",
        "upper.TXT": b"no\n",
    }
    _write(scratch, files)
    got = {(r.file_path, r.line_no): bytes(r.raw) for r in folder_lines(spark, scratch, piece_bytes=piece).collect()}
    want = {}
    for name, content in files.items():
        if name.endswith((".txt", ".csv")) and content:
            want |= {(name, i): line for i, line in enumerate(content.removesuffix(b"\n").split(b"\n"), 1)}
    assert got == want


def test_a_folder_without_quote_files_fails(spark, scratch):
    _write(scratch, {"notes.pdf": b"no"})
    for folder in (scratch, f"{scratch}/missing"):
        with pytest.raises(NoSourceFiles):
            folder_files(spark, folder)


def test_a_folder_becomes_an_archive(spark, scratch):
    files = {"in/2015/été a+b%20/q 1.txt": BULLETIN, "in/empty_2016.txt": b"", "in/2022/x.csv": EXPORT, "in/notes.pdf": b"no"}
    _write(scratch, files)
    folder, data_dir = f"{scratch}/in", f"{scratch}/tables"
    listed = {r.file_path: r.modified_at.timestamp() for r in folder_files(spark, folder).collect()}
    assert set(listed) == {n.removeprefix("in/") for n in files if n != "in/notes.pdf"}
    assert all(abs(os.path.getmtime(f"{folder}/{name}") - time) < 1 for name, time in listed.items())

    import_folder(spark, folder, data_dir)
    quotes = {r.CODE: r for r in jobs.consolidate_archive(spark, data_dir).collect()}
    assert quotes["ZX0000000001"].CLOTURE == 2.5 and quotes["ZX0000000001"].CAPITAUX == 25.0
    reasons = {r.file_path: r.status for r in jobs.ingest_ledger(spark, data_dir).collect()}
    assert reasons["empty_2016.txt"] == "failed" and reasons["2015/été a+b%20/q 1.txt"] == "processed"


def test_csv_text_and_round_trip(spark, scratch):
    names = [None, "", " padded ", "a,b", 'say "x"', "two\nlines", "plain"]
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, VALEUR string").coalesce(1).sort("i")
    quotes = rows.select(*[(F.col("VALEUR") if f.name == "VALEUR" else F.col("i").cast("string") if f.name == "CODE" else F.lit(None).cast(f.dataType)).alias(f.name) for f in QUOTE_SCHEMA.fields])
    write_csv(quotes, f"{scratch}/out")
    text = "".join(open(p, encoding="utf-8", newline="").read() for p in sorted(glob.glob(f"{scratch}/out/part-*")))
    fields = ["", '""', '" padded "', '"a,b"', '"say ""x"""', '"two\nlines"', "plain"]
    assert text == ",".join(QUOTE_SCHEMA.fieldNames()) + "\n" + "".join(f",,{i},{f},,,,,,,\n" for i, f in enumerate(fields))
    assert {int(r.CODE): r.VALEUR for r in read_csv(spark, f"{scratch}/out").collect()} == dict(enumerate(names))
    write_csv(quotes.limit(0), f"{scratch}/none")
    assert read_csv(spark, f"{scratch}/none").count() == 0
    assert any(open(p, encoding="utf-8").read().startswith("SEANCE,") for p in glob.glob(f"{scratch}/none/part-*"))


def test_loose_merge_keeps_repeated_headers(spark, scratch):
    _write(scratch, {"in/a_2022.csv": EXPORT, "in/b_2022.csv": b"Seance,Valeur,Date,close\n01/02/2022,GAMMA,x,5\n"})
    import_folder(spark, f"{scratch}/in", f"{scratch}/tables")
    merged = jobs.merge_loose_exports(spark, f"{scratch}/tables")
    assert merged.columns == ["SEANCE", "Valeur", "SEANCE_ORIG", "Année", "CLOSE", "CLOSE_2", "CODE", "DATE", "file_path", "line_no"]
    got = [(r.SEANCE.strftime("%Y-%m-%d"), r.Valeur, r.CLOSE, r.CLOSE_2, r.CODE, r.DATE) for r in merged.collect()]
    assert got == [
        ("2022-01-02", "GAMMA", "5", None, None, "x"),
        ("2022-05-01", "ACME", "1.5", "7", "X1", None),
        ("2022-05-01", "BETA", "2.5", None, "X2", None),
        ("2022-06-01", None, "3.5", "9", "X3", None),
    ]


def test_text_lines_of_earlier_batches_are_not_read_again(spark, scratch):
    from tickwright.streaming import archive_stream

    _write(scratch, {"in/a_2015.txt": BULLETIN})
    import_folder(spark, f"{scratch}/in", f"{scratch}/tables")
    files = spark.read.parquet(f"{scratch}/tables/archive_files.parquet")
    schema = spark.read.parquet(f"{scratch}/tables/archive_lines.parquet").schema
    for number in (7, 8):
        late = BULLETIN.splitlines()[1].replace(b"05/01", b"%02d/01" % number)
        batch = spark.createDataFrame([("a_2015.txt", number, bytearray(late))], schema)
        batch.write.mode("append").parquet(f"{scratch}/arriving")
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/arriving")
        archive_stream.run_line_stream(spark, stream, files, f"{scratch}/state")
    rows = archive_stream.SegmentStore(spark, f"{scratch}/state/store").committed(archive_stream.TEXT_ROWS)
    # Each epoch holds only the quote of the line that came with it.
    assert [(r.epoch, r.line_no) for r in rows.sort("epoch").collect()] == [(0, 7), (1, 8)]
    ledger = archive_stream.streamed_ledger(spark, files, f"{scratch}/state").first()
    assert (ledger.layout, ledger.rows) == (LAYOUT_LEGACY, 2)
