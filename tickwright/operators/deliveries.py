"""Quotes that several deliveries report: which one counts, what was corrected, what disagrees.

The archive repeats and corrects quotes: a file comes again, a later one holds another
close, an exported history covers the same days. These operators decide per session and
security. All decisions are aggregations or windows over (SEANCE, CODE), combined before
the shuffle, so a quote that very many files repeat never gathers in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.text import strip_ws
from tickwright.operators.clean import trim_identifiers
from tickwright.schema import COUNT_COLUMNS, PRICE_COLUMNS, QUOTE_COLUMNS

KEY = ["SEANCE", "CODE"]
# Columns in which history rows are compared, the most important first.
COMPARED = ["CLOTURE", "OUVERTURE", "PLUS_BAS", "PLUS_HAUT", *COUNT_COLUMNS, "CAPITAUX", "GROUPE", "VALEUR"]


def usable_close() -> Column:
    """The close, or null when it is missing or zero."""
    return F.when(F.col("CLOTURE") != 0, F.col("CLOTURE"))


def delivered_quotes(extracted: DataFrame, files: DataFrame) -> DataFrame:
    """Extracted quotes with a code and a name, stripped, and the time their file arrived."""
    named = trim_identifiers(extracted.where("CODE is not null and VALEUR is not null"))
    return named.join(files.select("file_path", "modified_at"), "file_path")


def latest_delivered_quotes(delivered: DataFrame) -> DataFrame:
    """One quote per session and security, taken whole from the delivery that counts.

    A quote with a close beats one without; then the file that arrived last wins, then the
    greater path, then the later line. ``files`` counts the files that report the quote and
    ``closes`` the different closes they give: above 1, the deliveries disagree.
    """
    order = [usable_close().isNotNull().alias("priced"), "modified_at", "file_path", "line_no"]
    best = F.max(F.struct(*order, *[c for c in QUOTE_COLUMNS if c not in KEY]))
    found = delivered.groupBy(KEY).agg(
        best.alias("best"), F.count_distinct("file_path").alias("files"), F.count_distinct(usable_close()).alias("closes")
    )
    return found.select(
        *[F.col(c) if c in KEY else F.col(f"best.{c}") for c in QUOTE_COLUMNS], "best.file_path", "best.line_no", "files", "closes"
    )


def quote_revisions(delivered: DataFrame) -> DataFrame:
    """Every delivery that changes a close delivered before, numbered per session and security.

    A file's close is that of its last line with one. Files follow each other by arrival,
    then by path; a close that comes back after a change is a revision too.
    """
    closes = delivered.where(usable_close().isNotNull()).groupBy(*KEY, "modified_at", "file_path")
    closes = closes.agg(F.max(F.struct("line_no", "CLOTURE")).alias("last"))
    by_arrival = Window.partitionBy(*KEY).orderBy("modified_at", "file_path")
    changes = closes.withColumn("old_close", F.lag("last.CLOTURE").over(by_arrival)).where("old_close <> last.CLOTURE")
    return changes.select(
        *KEY,
        F.row_number().over(by_arrival).cast("bigint").alias("revision"),
        F.col("modified_at").alias("revised_at"),
        "file_path",
        "last.line_no",
        "old_close",
        F.col("last.CLOTURE").alias("new_close"),
    )


def _dated_history(history: DataFrame) -> DataFrame:
    return history.where("SEANCE is not null")


def archive_history_overlap(consolidated: DataFrame, history: DataFrame) -> DataFrame:
    """Where the consolidated archive and a quote history hold the same quotes.

    Both are bags of rows. Per session and security: the rows on each side, and whether
    some close stands on both. Rows are first counted per close, so that a quote repeated
    very often arrives as a few counts.
    """
    sides = [(consolidated, "archive_rows"), (_dated_history(history), "history_rows")]
    rows = [
        side.select("SEANCE", strip_ws(F.col("CODE")).alias("CODE"), "CLOTURE", *[F.lit(int(name == n)).alias(n) for _, n in sides])
        for side, name in sides
    ]
    counts = {n: F.sum(n).alias(n) for _, n in sides}
    closes = rows[0].unionByName(rows[1]).groupBy(*KEY, "CLOTURE").agg(*counts.values())
    shared = F.col("CLOTURE").isNotNull() & (F.col("archive_rows") > 0) & (F.col("history_rows") > 0)
    found = closes.withColumn("shared", shared).groupBy(KEY).agg(*counts.values(), F.max("shared").alias("shared"))
    in_archive, in_history = F.col("archive_rows") > 0, F.col("history_rows") > 0
    return found.select(
        *KEY,
        F.when(in_archive & in_history, "both").when(in_archive, "archive").otherwise("history").alias("found_in"),
        "archive_rows",
        "history_rows",
        F.when(in_archive & in_history, F.col("shared")).alias("same_close"),
    )


def complete_quote_history(delivered: DataFrame, history: DataFrame) -> DataFrame:
    """Archive and history merged into one quote per session and security.

    A row with a close beats one without; then the archive's latest delivery beats the
    history, and of several history rows the greatest counts. These rules form one order,
    so both sources are decided together in a single aggregation.
    """
    order = ["priced", "from_archive", "modified_at", "file_path", "line_no", *COMPARED]
    archive = delivered.withColumn("from_archive", F.lit(True))
    other = trim_identifiers(_dated_history(history)).withColumn("from_archive", F.lit(False))
    rows = archive.unionByName(other, allowMissingColumns=True).withColumn("priced", usable_close().isNotNull())
    best = rows.groupBy(KEY).agg(F.max(F.struct(*order)).alias("best"))
    return best.select(
        *[F.col(c) if c in KEY else F.col(f"best.{c}") for c in QUOTE_COLUMNS],
        F.when(F.col("best.from_archive"), "archive").otherwise("history").alias("source"),
    )


def price_contradictions() -> dict[str, Column]:
    """Rules that a quote's prices break; null and zero prices are left out of comparisons."""
    opening, close, low, high = [F.when(F.col(c) != 0, F.col(c)) for c in PRICE_COLUMNS]

    def outside(price: Column) -> Column:
        return F.coalesce(price < low, F.lit(False)) | F.coalesce(price > high, F.lit(False))

    return {
        "low_above_high": F.coalesce(low > high, F.lit(False)),
        "open_outside": outside(opening),
        "close_outside": outside(close),
    }


# Reference SQL (DuckDB) over views of the inputs: delivered (extracted quotes with a code
# and a name, stripped, with modified_at), consolidated and history (dated rows).
LATEST_DELIVERED_QUOTES_SQL = f"""
SELECT {", ".join(QUOTE_COLUMNS)}, file_path, line_no, files, closes
FROM (
  SELECT *, row_number() OVER (PARTITION BY SEANCE, CODE
           ORDER BY coalesce(CLOTURE, 0) <> 0 DESC, modified_at DESC, file_path DESC, line_no DESC) AS place,
         count(DISTINCT file_path) OVER (PARTITION BY SEANCE, CODE) AS files,
         count(DISTINCT nullif(CLOTURE, 0)) OVER (PARTITION BY SEANCE, CODE) AS closes
  FROM delivered)
WHERE place = 1
"""

QUOTE_REVISIONS_SQL = """
WITH closes AS (
  SELECT SEANCE, CODE, modified_at, file_path, max(line_no) AS line_no, arg_max(CLOTURE, line_no) AS new_close
  FROM delivered WHERE CLOTURE <> 0 GROUP BY ALL),
steps AS (
  SELECT *, lag(new_close) OVER (PARTITION BY SEANCE, CODE ORDER BY modified_at, file_path) AS old_close FROM closes)
SELECT SEANCE, CODE, row_number() OVER (PARTITION BY SEANCE, CODE ORDER BY modified_at, file_path) AS revision,
       modified_at AS revised_at, file_path, line_no, old_close, new_close
FROM steps WHERE old_close <> new_close
"""

ARCHIVE_HISTORY_OVERLAP_SQL = """
WITH a AS (SELECT SEANCE, CODE, count(*) AS n, list(CLOTURE) FILTER (CLOTURE IS NOT NULL) AS closes FROM consolidated GROUP BY ALL),
h AS (SELECT SEANCE, CODE, count(*) AS n, list(CLOTURE) FILTER (CLOTURE IS NOT NULL) AS closes FROM history GROUP BY ALL)
SELECT SEANCE, CODE, CASE WHEN h.n IS NULL THEN 'archive' WHEN a.n IS NULL THEN 'history' ELSE 'both' END AS found_in,
       coalesce(a.n, 0), coalesce(h.n, 0),
       CASE WHEN a.n > 0 AND h.n > 0 THEN coalesce(list_has_any(a.closes, h.closes), false) END AS same_close
FROM a FULL JOIN h USING (SEANCE, CODE)
"""

COMPLETE_QUOTE_HISTORY_SQL = f"""
WITH latest AS ({LATEST_DELIVERED_QUOTES_SQL}),
rows AS (
  SELECT {", ".join(QUOTE_COLUMNS)}, 'archive' AS source FROM latest
  UNION ALL SELECT {", ".join(QUOTE_COLUMNS)}, 'history' FROM history)
SELECT * FROM rows
QUALIFY row_number() OVER (PARTITION BY SEANCE, CODE
  ORDER BY coalesce(CLOTURE, 0) <> 0 DESC, source, {", ".join(f"{c} DESC NULLS LAST" for c in COMPARED)}) = 1
"""
