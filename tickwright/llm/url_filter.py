"""URL filtering: host and path rules first, a character language-model ratio for the rest.

Two smoothed variable-order Markov models are counted, one on accepted and one on
rejected URLs. A URL's score is the difference of its log-likelihoods under the two
models divided by its length; the decision threshold is calibrated on the labelled URLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm.common import load, stored

# (host, path prefix, verdict): a rule holds for its host and all subdomains.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

# Characters of a URL are folded to 41 symbols, so the model of contexts of up to
# MAX_CONTEXT characters has at most 41 + 41**2 + 41**3 (about 71,000) rows and can
# always be broadcast.
MAX_CONTEXT = 2
ALPHABET = 41
# Weight of the shorter context's estimate, in counts.
BACKOFF_WEIGHT = 5.0


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, prefix, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(prefix)
        hit = F.struct(F.lit(rule_host + prefix).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, hit).otherwise(found)
    return found


def _folded(text: Column) -> Column:
    """Lower-case; digits become 0, and characters outside a small set become ``*``."""
    return F.regexp_replace(F.regexp_replace(F.lower(text), "[0-9]", "0"), "[^a-z0./:_%&=?#+~@-]", "*")


def _positions(urls: DataFrame, *keep: str) -> DataFrame:
    """One row per character, with the character and its preceding context."""
    text = F.concat(F.lit("^" * MAX_CONTEXT), _folded(F.col("text")))
    return (
        urls.select(*keep, text.alias("t"))
        .where(F.length("t") > MAX_CONTEXT)
        .select(*keep, "t", F.explode(F.sequence(F.lit(1), F.length("t") - MAX_CONTEXT)).alias("i"))
        .select(*keep, F.expr(f"substring(t, i, {MAX_CONTEXT + 1})").alias("gram"))
    )


def train_ratio_model(labelled: DataFrame) -> DataFrame:
    """Count both Markov models and return the log-likelihood ratio of every seen gram.

    ``labelled`` has ``text`` and ``accepted`` (boolean). The result (gram, ratio) holds
    grams of one character up to the full context; a gram that was never seen falls
    back to its longest seen ending.
    """
    seen = _positions(labelled, "accepted").groupBy("gram", "accepted").count()
    orders = F.explode(F.sequence(F.lit(1), F.lit(MAX_CONTEXT + 1))).alias("n")
    counts = (
        seen.select("gram", "accepted", "count", orders)
        .select(F.expr("right(gram, n)").alias("gram"), "accepted", "count", "n")
        .groupBy("gram", "n")
        .agg(*[F.sum(F.when(F.col("accepted") == flag, F.col("count")).otherwise(0)).alias(f"c{int(flag)}") for flag in (False, True)])
        .withColumn("context", F.expr("left(gram, n - 1)"))
    )
    totals = counts.groupBy(F.col("context").alias("of"), F.col("n").alias("of_n")).agg(F.sum("c0").alias("t0"), F.sum("c1").alias("t1"))
    counts = counts.join(totals, (F.col("context") == F.col("of")) & (F.col("n") == F.col("of_n"))).select("gram", "n", "c0", "c1", "t0", "t1")
    # Every order of the model reads the counts again; written once, they keep the plans small.
    counts = stored(counts, "gram-counts")

    def smoothed(flag: int, lower: Column | float) -> Column:
        return (F.col(f"c{flag}") + BACKOFF_WEIGHT * lower) / (F.col(f"t{flag}") + BACKOFF_WEIGHT)

    model = counts.where("n = 1").select("gram", smoothed(0, F.lit(1 / ALPHABET)).alias("p0"), smoothed(1, F.lit(1 / ALPHABET)).alias("p1"))
    for n in range(2, MAX_CONTEXT + 2):
        shorter = model.where(F.length("gram") == n - 1).select(F.col("gram").alias("ending"), F.col("p0").alias("q0"), F.col("p1").alias("q1"))
        longer = counts.where(F.col("n") == n).join(shorter, F.expr(f"right(gram, {n - 1})") == F.col("ending"))
        model = model.unionByName(longer.select("gram", smoothed(0, F.col("q0")).alias("p0"), smoothed(1, F.col("q1")).alias("p1")))
    return stored(model.select("gram", F.log(F.col("p1") / F.col("p0")).alias("ratio")), "ratio-model")


def score_urls(urls: DataFrame, model: DataFrame, key: str) -> DataFrame:
    """Length-normalised log-likelihood difference per URL: above 0 looks accepted.

    Characters never seen in training, and empty URLs, count as neutral.
    """
    grams = _positions(urls, key)
    ratio = F.lit(0.0)
    for n in range(1, MAX_CONTEXT + 2):
        part = F.broadcast(model.where(F.length("gram") == n).select(F.col("gram").alias(f"g{n}"), F.col("ratio").alias(f"r{n}")))
        grams = grams.join(part, F.expr(f"right(gram, {n})") == F.col(f"g{n}"), "left")
        ratio = F.coalesce(F.col(f"r{n}"), ratio)
    return grams.groupBy(key).agg(F.avg(ratio).alias("score"))


def calibrate(scored: DataFrame) -> DataFrame:
    """The threshold midway between the median scores of accepted and rejected URLs (one row).

    Without labelled URLs of both kinds it is 0.
    """
    middle = [F.percentile_approx(F.when(F.col("accepted") == flag, F.col("score")), 0.5, 1000) for flag in (True, False)]
    return scored.agg(F.coalesce((middle[0] + middle[1]) / 2, F.lit(0.0)).alias("threshold"))


def filter_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """Judge every URL: by the longest fitting rule, else by the language-model ratio.

    URLs that a rule decides are the training data of the two models. Null URLs and URLs
    without ``://`` have an empty host and path and count as neutral text. Returns
    page_id, host, path, rule, verdict and score; repeated page ids share one score.
    """
    judged = pages.select("page_id", "url").select(
        "page_id", F.coalesce("url", F.lit("")).alias("text"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
    )
    judged = judged.withColumn("hit", match_rule(F.col("host"), F.col("path"), rules))
    accepted = F.col("hit.verdict") == "allow"
    address = F.concat("host", "path").alias("text")
    model = train_ratio_model(judged.where("hit is not null").select(address, accepted.alias("accepted")))
    scores = stored(score_urls(judged.select(F.xxhash64("host", "path").alias("address"), address).distinct(), model, "address"), "url-scores")
    scored = judged.withColumn("address", F.xxhash64("host", "path")).join(scores, "address", "left").withColumn("score", F.coalesce("score", F.lit(0.0)))
    threshold = calibrate(scored.where("hit is not null").select("score", accepted.alias("accepted")))
    by_model = F.when(F.col("score") >= F.col("threshold"), "allow").otherwise("block")
    return scored.join(F.broadcast(threshold)).select(
        "page_id", "host", "path", F.col("hit.rule").alias("rule"), F.coalesce("hit.verdict", by_model).alias("verdict"), "score"
    )


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict for every page's URL."""
    return filter_urls(load(spark, data_dir, "pages"))
