"""Quality classifier trained without labels: heuristic labellers vote, a model weighs them, a linear scorer generalises.

Each labeller calls a text good or bad, or abstains.  Expectation-maximisation
over the counts of vote patterns estimates how reliable each labeller is, and
with that how likely a text with given votes is good.  These posteriors train a
logistic scorer on hashed byte trigrams, which judges every text.
"""

from __future__ import annotations

from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysignal.llm.tables import add_from_text, documents

BAD, GOOD, ABSTAIN = 0, 1, 2
LABELLERS = 8
FEATURES = 2048
# The scorer is fitted on about this many texts, drawn by hash of the key; the votes of all texts are counted.
TRAINING_ROWS = 8000
EM_ROUNDS = 100
STEPS = 200
PENALTY = 1e-4
SYMBOLS = b"#*$%&|<>{}[]=~^\\"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def votes(text: str) -> tuple[int, ...]:
    """What each labeller says.

    Seven look for a defect (many symbols, many words with one, capitals,
    exclamations, little variety, a dominant word, words said twice in a row) and
    abstain without it; the last takes regular sentences for good and their
    absence for bad.  Most defects are seen by two of them.
    """
    body = text.encode()
    words = body.split()
    n = len(words)
    if n < 5:
        return (ABSTAIN,) * LABELLERS
    size = sum(map(len, words))
    counts = Counter(words)
    capitals = size - len(b"".join(words).translate(None, CAPITALS))
    symbols = len(body) - len(body.translate(None, SYMBOLS))
    # Long texts repeat words by nature, so variety is measured against the square root of the length.
    variety = len(counts) / min(n, 6 * n**0.5)
    stops = sum(map(body.count, (b".", b"?")))
    defects = (
        symbols > 0.03 * size,
        sum(w[-1] in SYMBOLS for w in words) > 0.2 * n,
        capitals > 0.3 * size,
        body.count(b"!") > 0.15 * n,
        variety < 0.4,
        n >= 30 and max(counts.values()) > 0.2 * n,
        sum(map(eq, words, words[1:])) > max(2, 0.1 * n),
    )
    sentences = GOOD if 0.01 * n <= stops <= 0.25 * n else BAD if n >= 50 and not stops else ABSTAIN
    return (*(BAD if found else ABSTAIN for found in defects), sentences)


def posteriors(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability that texts with each vote pattern are good.

    ``patterns`` has a row per pattern and a column per labeller.  Given the
    class, labellers vote independently.  Their rates start from a count of
    votes, in which a defect outweighs a good impression, and are refined until
    they explain the counts best.
    """
    outcomes = (patterns[:, :, None] == np.arange(3)).astype(float)
    for_good, for_bad = outcomes[:, :, GOOD].sum(1), outcomes[:, :, BAD].sum(1)
    good = (for_good + 4) / (for_good + 9 * for_bad + 5)
    for _ in range(EM_ROUNDS):
        by_class = np.stack([counts * (1 - good), counts * good])
        rates = np.einsum("cp,plv->clv", by_class, outcomes) + 0.1
        rates /= rates.sum(axis=2, keepdims=True)
        share = (by_class.sum(axis=1) + 1) / (counts.sum() + 2)
        logs = np.einsum("plv,clv->cp", outcomes, np.log(rates)) + np.log(share)[:, None]
        good = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return good


def features(text: str, said: tuple[int, ...]) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams, then a sign for each labeller that said bad."""
    body = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    row = np.zeros(FEATURES + LABELLERS, np.float32)
    if len(body) > 2:
        hashed = ((body[:-2] * 961 + body[1:-1] * 31 + body[2:]) * np.uint32(2654435761)) >> np.uint32(21)
        row[:FEATURES] = np.sqrt(np.bincount(hashed, minlength=FEATURES) / len(hashed))
    row[FEATURES:] = [v == BAD for v in said]
    return row


def fit_scorer(inputs: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights and intercept of a logistic model of soft labels, by Adam steps over all rows."""
    rows = np.hstack([inputs, np.ones((len(inputs), 1), np.float32)])
    good = good.astype(np.float32)
    weights = np.zeros(rows.shape[1], np.float32)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        error = 1 / (1 + np.exp(-np.clip(rows @ weights, -50, 50))) - good
        slope = error @ rows / max(1, len(rows)) + PENALTY * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def train(docs: DataFrame, text: str = "text", key: str = "doc_id") -> np.ndarray:
    """The scorer for ``docs``.

    The vote patterns of all texts are counted; there are 3 ** LABELLERS at most,
    so the counts fit the driver.  Features of TRAINING_ROWS texts do as well.
    """

    def vote(texts: list[str]) -> list[pa.Array]:
        return [pa.array(["".join(map(str, votes(t))) for t in texts], pa.string())]

    counted = add_from_text(docs, text, "votes string", vote, []).groupBy("votes").count().toPandas()
    if counted.empty:
        return np.zeros(FEATURES + LABELLERS + 1)
    patterns = np.array([list(map(int, v)) for v in counted["votes"]])
    good = dict(zip(counted["votes"], posteriors(patterns, counted["count"].to_numpy(float))))

    def learn(texts: list[str]) -> list[pa.Array]:
        said = [votes(t) for t in texts]
        rows = [features(t, v).astype(np.float16).tobytes() for t, v in zip(texts, said)]
        return [pa.array(["".join(map(str, v)) for v in said], pa.string()), pa.array(rows, pa.binary())]

    share = min(1.0, TRAINING_ROWS / int(counted["count"].sum()))
    drawn = F.pmod(F.xxhash64(F.lit(29), F.col(key), F.col(text)), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = add_from_text(docs.where(drawn), text, "votes string, features binary", learn, []).toPandas()
    if sample.empty:
        return np.zeros(FEATURES + LABELLERS + 1)
    inputs = np.stack([np.frombuffer(f, np.float16) for f in sample["features"]]).astype(np.float32)
    return fit_scorer(inputs, sample["votes"].map(good).to_numpy())


def score_quality(docs: DataFrame, text: str = "text", key: str = "doc_id", keep: list[str] | None = None, least: float = 0.5) -> DataFrame:
    """``docs`` with ``score``, the probability that the text is good, and ``kept``, whether it reaches ``least``.

    A null or blank text scores 0 and is not kept.  Equal texts score alike.
    """
    weights = train(docs, text, key)
    shipped = docs.sparkSession.sparkContext.broadcast(weights)

    def score(texts: list[str]) -> list[pa.Array]:
        own = shipped.value
        raw = np.array([features(t, votes(t)) @ own[:-1] + own[-1] if t.strip() else -np.inf for t in texts], float)
        good = 1 / (1 + np.exp(-np.clip(raw, -700, 700)))
        good[np.isneginf(raw)] = 0
        return [pa.array(good), pa.array(good >= least)]

    return add_from_text(docs, text, "score double, kept boolean", score, keep)


def keep_good(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` without the rows the classifier rejects."""
    row = docs.select(F.struct("*").alias("row"), F.col(text).alias("__text"), F.col(key).alias("__key"))
    return score_quality(row, "__text", "__key", ["row"]).where("kept").select("row.*")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    return score_quality(documents(spark, tables_dir), keep=["doc_id"])
