"""Text helpers: Unicode white space, lenient UTF-8 decoding, encodings."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Python's str.isspace() accepts, derived from the rule
# rather than listed: ASCII blanks and controls \t-\r, \x1c-\x1f, NEL,
# non-breaking space and the Unicode space separators.
WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())

# The same set as a Java regular-expression character class.
WHITESPACE_CLASS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE) + "]"
# A run of that set, written compactly: Java's Unicode white space plus the four
# information separators \x1c-\x1f (the tests check both sets are equal).
WHITESPACE_RUN = r"(?U)[\s\x{1c}-\x{1f}]+"

REPLACEMENT_CHAR = "�"
STAND_IN = "\ufdd0"
BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.btrim(col, F.lit(WHITESPACE))


def normalize_ws(col: Column) -> Column:
    """Collapse every run of Unicode white space to one space and strip the ends."""
    return F.btrim(F.regexp_replace(col, WHITESPACE_RUN, " "), F.lit(" "))


def split_ws(col: Column) -> Column:
    """Split on runs of Unicode white space, dropping empty pieces.

    Runs are collapsed first (one cached pattern), so the split itself is a
    single-character split that compiles no regular expression per row.
    """
    return F.array_remove(F.split(normalize_ws(col), " "), "")


def decode_utf8_lenient(raw: Column) -> Column:
    """Decode bytes as UTF-8, dropping every byte that is not valid UTF-8.

    A Latin-1 letter such as 0xC9 simply vanishes; nothing is substituted.
    Valid lines are passed through untouched, and so is a replacement character that
    the line itself holds: a noncharacter stands in for it while bad bytes are dropped.
    """
    as_text = raw.cast("string")
    shielded = F.replace(as_text, F.lit(REPLACEMENT_CHAR), F.lit(STAND_IN))
    return F.when(F.is_valid_utf8(as_text), as_text).otherwise(
        F.replace(
            F.replace(F.make_valid_utf8(shielded), F.lit(REPLACEMENT_CHAR), F.lit("")),
            F.lit(STAND_IN),
            F.lit(REPLACEMENT_CHAR),
        )
    )


def is_valid_utf8(raw: Column) -> Column:
    return F.is_valid_utf8(raw.cast("string"))


def decode_as(raw: Column, encoding: Column) -> Column:
    """Decode bytes strictly with the file's detected encoding."""
    return F.when(encoding == F.lit("UTF-8"), raw.cast("string")).otherwise(
        F.decode(raw, "ISO-8859-1")
    )


def drop_bom(raw: Column) -> Column:
    """Remove a leading UTF-8 byte-order mark from a binary line."""
    bom = F.lit(bytearray(BYTE_ORDER_MARK))
    return F.when(F.substring(raw, 1, 3) == bom, F.substring(raw, 4, 2147483647)).otherwise(raw)


def strip_trailing_cr(text: Column) -> Column:
    """Drop one trailing carriage return left by CRLF files."""
    return F.regexp_replace(text, r"\r\z", "")
