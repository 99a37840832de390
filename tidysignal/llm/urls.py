"""URL filters: host and path rules first, then a character language model of accepted and rejected URLs.

URLs that a rule decides are the examples.  Two variable-order Markov models,
one per verdict, give the likelihood of a URL's characters; URLs without a rule
are judged by the difference of the two, per character, against a threshold
calibrated on examples that the models did not see.  All of it is DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidysignal.llm.tables import pages, stored

# Host (with its subdomains) and start of the path, and the verdict; the longest that fits decides.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
ORDER = 5  # characters of the longest n-gram
LEAST_SEEN = 4  # a longer context counts from so many occurrences on
PRIOR = 4.0  # weight of the shorter context's prediction, in occurrences
ALPHABET = 256
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str = "url") -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: str = "url") -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_shape(url: str = "url") -> Column:
    """The whole URL, with its host in lower case and every digit as 0, between two line ends."""
    scheme = F.regexp_extract(url, r"(?s)^(.*?://)?", 1)
    rest = F.regexp_extract(url, r"(?s)^(?:.*?://[^/?#]*)?(.*)$", 1)
    text = F.coalesce(F.concat(scheme, url_host(url), rest), F.lit(""))
    return F.concat(F.lit("\n"), F.translate(text, "123456789", "000000000"), F.lit("\n"))


def matching_rule(rules: dict[str, str], host: str = "host", path: str = "path") -> Column:
    """The longest rule that fits, or null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        own_host, slash, own_path = rule.partition("/")
        same_host = (F.col(host) == own_host) | F.col(host).endswith("." + own_host)
        fits.append(F.when(same_host & F.col(path).startswith(slash + own_path), F.lit(rule)))
    return F.coalesce(*fits) if fits else F.lit(None).cast("string")


def _grams(texts: DataFrame) -> DataFrame:
    """``texts`` with a row for every run of 1 to ORDER characters of ``shape``, as ``gram``."""
    runs = f"transform(sequence(1, {ORDER}), n -> transform(sequence(1, greatest(length(shape) - n + 1, 1)), i -> substring(shape, i, n)))"
    return texts.withColumn("gram", F.explode(F.expr(f"array_compact(transform(flatten({runs}), g -> nullif(g, '')))")))


def model_differences(examples: DataFrame) -> DataFrame:
    """(gram, gain) from ``examples`` (shape, accepted, rejected), the numbers of URLs of each shape.

    Each model predicts a character from the characters before it: its count
    after that context, plus PRIOR times the prediction from the context without
    its first character.  ``gain`` is what a gram adds to the log-likelihood
    difference over the next shorter one, so the gains of all grams of a URL add
    up to the prediction of each character from its longest known context.
    """
    sums = [F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")]
    counts = stored(_grams(examples).groupBy("gram").agg(*sums), "url-grams")
    contexts = counts.groupBy(F.expr("left(gram, length(gram) - 1)").alias("context"), F.length("gram").alias("size"))
    contexts = contexts.agg(F.sum("accepted").alias("all_accepted"), F.sum("rejected").alias("all_rejected"))
    contexts = contexts.where(f"size = 1 or all_accepted + all_rejected >= {LEAST_SEEN}").drop("size")
    known = counts.withColumn("context", F.expr("left(gram, length(gram) - 1)")).join(contexts, "context")
    known = stored(known.withColumn("shorter", F.expr("substring(gram, 2)")), "url-contexts")
    uniform = F.lit(1.0 / ALPHABET)
    levels, below = None, None
    for size in range(1, ORDER + 1):
        level = known.where(F.length("gram") == size)
        if below is None:
            level = level.withColumns({"low_accepted": uniform, "low_rejected": uniform})
        else:
            low = below.select(
                F.col("gram").alias("shorter"), F.col("p_accepted").alias("low_accepted"), F.col("p_rejected").alias("low_rejected")
            )
            level = level.join(low, "shorter")
        smoothed = {
            f"p_{c}": (F.col(c) + PRIOR * F.col(f"low_{c}")) / (F.col(f"all_{c}") + PRIOR) for c in ("accepted", "rejected")
        }
        below = level.withColumns(smoothed)
        gain = F.log("p_accepted") - F.log("p_rejected") - F.log("low_accepted") + F.log("low_rejected")
        own = below.select("gram", gain.alias("gain"))
        levels = own if levels is None else levels.union(own)
    return stored(levels, "url-model")


def best_threshold(scored: DataFrame) -> float:
    """The score from which on URLs are best accepted, halfway to the next lower one seen.

    There the two kinds of error, as shares of their class, are smallest together.
    """
    bins = scored.groupBy(F.round("score", 2).alias("score")).agg(F.sum("accepted").alias("a"), F.sum("rejected").alias("r"))
    below = Window.orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    lost = F.coalesce(F.sum("a").over(below), F.lit(0)) / F.greatest(F.sum("a").over(everything), F.lit(1))
    caught = F.coalesce(F.sum("r").over(below), F.lit(0)) / F.greatest(F.sum("r").over(everything), F.lit(1))
    lower = F.coalesce(F.lag("score").over(Window.orderBy("score")), F.col("score") - 0.01)
    errors = bins.select(((F.col("score") + lower) / 2).alias("threshold"), (lost - caught).alias("error"))
    best = errors.orderBy("error", "threshold").first()
    return best.threshold if best else 0.0


def filter_urls(table: DataFrame, url: str = "url", rules: dict[str, str] = RULES) -> DataFrame:
    """``table`` with ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (allow or block).

    Digits count as one character, so URLs fall into far fewer shapes, and each
    shape is scored once.  Rules read host and path, the models the whole URL.
    A null URL, or one without ``://``, has an empty host and path and is judged
    by the models like any other without a rule.
    """
    parts = table.drop("host", "path", "rule", "score", "verdict", "shape")
    parts = parts.withColumns({"host": url_host(url), "path": url_path(url)}).withColumn("rule", matching_rule(rules))
    allowed = [rule for rule, verdict in rules.items() if verdict == "allow"]
    parts = parts.withColumn("shape", url_shape(url))
    accepted = F.count(F.when(F.col("rule").isin(allowed), 1)).alias("accepted")
    rejected = F.count(F.when(~F.col("rule").isin(allowed), 1)).alias("rejected")
    shapes = parts.groupBy("shape").agg(accepted, rejected).withColumn("number", F.monotonically_increasing_id())
    shapes = stored(shapes, "url-shapes")
    held_out = F.pmod(F.xxhash64("shape"), F.lit(5)) == 0
    examples = shapes.where("accepted + rejected > 0")
    model = model_differences(examples.where(~held_out))
    grams = _grams(shapes.select("number", "shape")).select("number", "gram")  # a long URL must not travel with each of its runs
    summed = grams.join(model, "gram").groupBy("number").agg(F.sum("gain").alias("gain"))
    score = (F.coalesce("gain", F.lit(0.0)) / F.length("shape")).alias("score")
    scored = stored(shapes.join(summed, "number", "left").select("shape", "accepted", "rejected", score), "url-scores")
    threshold = best_threshold(scored.where("accepted + rejected > 0").where(held_out))
    judged = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    by_rule = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()], judged)
    return parts.join(scored.select("shape", "score"), "shape").withColumn("verdict", by_rule).drop("shape")


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return filter_urls(pages(spark, tables_dir).select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict", "score")
