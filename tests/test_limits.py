"""Limits of single rules: very long lines and fields, empty and constant inputs, odd bytes."""

from __future__ import annotations

from pyspark.sql import functions as F

from tickwright.functions.numbers import truncate_to_long
from tickwright.functions.text import decode_utf8_lenient
from tickwright.operators.delimited import split_fields_raw, unquote
from tickwright.operators.text_quotes import LEGACY_LINE_PATTERN, REVISED_LINE_PATTERN


def test_a_very_long_quoted_field_is_read(spark):
    row = spark.range(1).select(F.concat(F.lit('a;"'), F.repeat(F.lit("x"), 1_000_000), F.lit('";b')).alias("t"))
    fields = row.select(F.transform(split_fields_raw(F.col("t"), ";"), lambda f: F.length(unquote(f))).alias("n")).first().n
    assert fields == [1, 1_000_000, 1]


def test_a_line_of_very_many_words_is_read(spark):
    for pattern in (LEGACY_LINE_PATTERN, REVISED_LINE_PATTERN):
        text = F.concat(F.lit("11 ZX1 "), F.repeat(F.lit("word "), 100_000), F.lit("1,5 1,5 1,5 1,5 7 8 9"))
        name = spark.range(1).select(F.regexp_extract(text, pattern, 1).alias("n")).first().n
        assert len(name) == 500_000


def test_a_real_replacement_character_survives_bad_bytes(spark):
    row = spark.createDataFrame([(bytearray("a�b".encode() + b"\xc9c"),)], "raw binary")
    assert row.select(decode_utf8_lenient(F.col("raw")).alias("t")).first().t == "a�bc"


def test_bigint_limits(spark):
    values = spark.createDataFrame([(-(2.0**63),), (9223372036854774784.0,), (2.0**63,)], "v double")
    assert [r.n for r in values.select(truncate_to_long(F.col("v")).alias("n")).collect()] == [-(2**63), 9223372036854774784, 0]
