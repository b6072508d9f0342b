"""Rules that read a source file's year and layout from its path."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwright.schema import LAYOUT_CSV, LAYOUT_LEGACY, LAYOUT_REVISED

# A four-digit year anywhere in the path: "20" and two digits.
PATH_YEAR_PATTERN = r"20\d{2}"
# Otherwise the first run of exactly two digits in the file name.
NAME_TWO_DIGIT_PATTERN = r"(?<!\d)(\d{2})(?!\d)"
# Two-digit years up to this value are 20xx, later ones 19xx.
TWO_DIGIT_YEAR_PIVOT = 25
# Text files of these years use the revised bulletin layout.
REVISED_YEARS = (2018, 2021)

SOURCE_EXTENSIONS = (".txt", ".csv")


def is_source_path(path: Column) -> Column:
    """A quote file: the listed path ends with exactly .txt or .csv (lower case)."""
    return path.endswith(SOURCE_EXTENSIONS[0]) | path.endswith(SOURCE_EXTENSIONS[1])


def path_year(path: Column) -> Column:
    """The year a path names (largest 20xx match, else a two-digit run in the name)."""
    # Every match has four digits, so the text maximum is the numeric one.
    four = F.array_max(F.regexp_extract_all(F.lower(path), F.lit(PATH_YEAR_PATTERN), 0)).cast("int")
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    two_text = F.regexp_extract(name, NAME_TWO_DIGIT_PATTERN, 1)
    two = F.when(two_text != "", two_text).cast("int")
    two_year = F.when(two <= TWO_DIGIT_YEAR_PIVOT, two + 2000).otherwise(two + 1900)
    return F.coalesce(four, two_year).cast("int")


def path_layout(path: Column, year: Column) -> Column:
    """csv for .csv paths, revised for text of 2018-2021, legacy for all other text."""
    lo, hi = REVISED_YEARS
    return (
        F.when(F.lower(path).endswith(".csv"), F.lit(LAYOUT_CSV))
        .when(year.between(lo, hi), F.lit(LAYOUT_REVISED))
        .otherwise(F.lit(LAYOUT_LEGACY))
    )
