"""The source archive: its listing, the routing of files to parsers, its lines.

The archive arrives as two tables: ``archive_files`` (one row per file) and
``archive_lines`` (one row per physical line, raw bytes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.paths import is_source_path, path_layout, path_year
from tickwright.functions.text import decode_utf8_lenient, strip_ws
from tickwright.schema import LAYOUT_CSV
from tickwright.session import with_columns_once


class NoSourceFiles(RuntimeError):
    """Raised when an archive lists no .txt or .csv file."""


def list_sources(files: DataFrame) -> DataFrame:
    """Listed files whose path ends with exactly .txt or .csv.

    The listing names each path once, so no de-duplication (and no shuffle) is
    needed.
    """
    return files.where(is_source_path(F.col("file_path"))).select("file_path", "modified_at")


def require_sources(sources: DataFrame) -> DataFrame:
    """Fail when the archive has no quote file (a one-row probe, not a full count)."""
    if sources.isEmpty():
        raise NoSourceFiles("the archive lists no .txt or .csv file")
    return sources


def route_sources(files: DataFrame) -> DataFrame:
    """Each quote file with the year its path names and the layout that parses it.

    Both are made once per file: Spark would otherwise repeat the path rules for every
    line that is joined with the files of one layout.
    """
    sources = with_columns_once(list_sources(files), {"year": path_year(F.col("file_path"))})
    layout = path_layout(F.col("file_path"), F.col("year"))
    return with_columns_once(sources, {"layout": layout}).select("file_path", "year", "layout")


def routed_lines(routes: DataFrame, lines: DataFrame, layouts: list[str] | None = None) -> DataFrame:
    """Lines of routed files, each tagged with its file's layout.

    Spark broadcasts the per-file routing table when its size in bytes allows it;
    otherwise the join shuffles on the path and adaptive execution splits the
    partitions of very large files.
    """
    r = routes.select("file_path", "layout")
    if layouts:
        r = r.where(F.col("layout").isin(layouts))
    return lines.join(r, "file_path", "inner")


def decode_archive_lines(routes: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of the .txt sources as clean text: lenient UTF-8, stripped, non-empty."""
    text_routes = routes.where(F.col("layout") != LAYOUT_CSV)
    tagged = routed_lines(text_routes, lines).select("file_path", "line_no", "layout", "raw")
    text = strip_ws(decode_utf8_lenient(F.col("raw")))
    decoded = with_columns_once(tagged, {"text": text}).drop("raw")
    return decoded.where(F.col("text") != "")


# Reference SQL (DuckDB, over a view named archive_files).
ROUTE_SOURCES_SQL = r"""
SELECT file_path, y AS year,
       CASE WHEN lower(file_path) LIKE '%.csv' THEN 'csv' WHEN y BETWEEN 2018 AND 2021 THEN 'revised' ELSE 'legacy' END AS layout
FROM (
  SELECT file_path,
         coalesce(list_max(list_transform(regexp_extract_all(lower(file_path), '20\d{2}'), lambda x: x::INT)),
                  CASE WHEN two <= 25 THEN 2000 + two WHEN two IS NOT NULL THEN 1900 + two END)::INT AS y
  FROM (
    SELECT file_path,
           nullif(regexp_extract(regexp_extract(file_path, '[^/]*$'), '(^|[^0-9])([0-9]{2})([^0-9]|$)', 2), '')::INT AS two
    FROM archive_files WHERE suffix(file_path, '.txt') OR suffix(file_path, '.csv')))
"""
