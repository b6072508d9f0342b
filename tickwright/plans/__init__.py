"""End-to-end jobs composed from the operators."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

REPORTS_AT_ONCE = 6


def write_reports(reports: dict[str, DataFrame], report_dir: str) -> None:
    """Write each report (a small table) as Parquet below ``report_dir``.

    Small jobs leave most of a cluster idle, so several are submitted at once.
    """

    @inheritable_thread_target
    def write(name: str) -> None:
        reports[name].write.parquet(f"{report_dir}/{name}")

    with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
        list(pool.map(write, reports))
