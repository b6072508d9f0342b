"""Set apart quotes whose prices contradict each other before they enter an analysis."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.operators.deliveries import price_contradictions

PASSED = "passed"
QUARANTINED = "quarantined"


@dataclass
class Quarantine:
    """The two written tables; together they hold every quote."""

    passed: DataFrame
    quarantined: DataFrame
    paths: dict[str, str]


def quarantine_quotes(extracted: DataFrame, run_dir: str) -> Quarantine:
    """Judge every quote once and write it to one of two tables below ``run_dir``.

    The quarantined rows are unchanged but for three flags that say what contradicts what.
    """
    spark, rules = extracted.sparkSession, price_contradictions()
    judged = extracted.withColumns(rules)
    broken = F.greatest(*rules)
    judged.withColumn("part", F.when(broken, QUARANTINED).otherwise(PASSED)).write.partitionBy("part").parquet(run_dir)
    paths = {part: f"{run_dir}/part={part}" for part in (PASSED, QUARANTINED)}
    for path in paths.values():  # a table without rows exists too
        judged.limit(0).write.mode("append").parquet(path)
    read = {part: spark.read.schema(judged.schema).parquet(path) for part, path in paths.items()}
    return Quarantine(read[PASSED].drop(*rules), read[QUARANTINED], paths)
