"""Quality rules on repetition: repeated passages of a text, found with a suffix array over its words.

For every position of a text the suffix array gives the longest passage that
starts there and occurs again in the same text.  The union of these passages is
what the text says more than once; a text is rejected when that part, or its
longest single repeat, is too large.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysignal.llm.tables import add_from_text, documents

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
WINDOW = 8  # words of the windows behind n_repeat_words
# Texts are indexed together in blocks of about this many words; a longer text is a block of its own.
BLOCK_WORDS = 200_000

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " n_covered_words long, longest_repeat long"
)


def repeat_lengths(symbols: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest substring that starts there and occurs at another position too.

    Prefix doubling sorts the suffixes; only positions whose prefix is not yet
    unique are sorted again.  The ranks of every round are kept, so the common
    prefix of neighbours in the suffix array is read off from the widest round down.
    """
    n = len(symbols)
    if n == 0:
        return np.zeros(0, np.int64)
    sizes = np.bincount(symbols)
    rank = (np.cumsum(sizes) - sizes)[symbols]
    active = np.flatnonzero(sizes[symbols] > 1)
    rounds, width = [], 1
    while active.size:
        rounds.append(rank)
        ahead = active + width
        after = np.where(ahead < n, rank[np.minimum(ahead, n - 1)] + 1, 0)
        key = rank[active] * (n + 1) + after
        order = np.argsort(key, kind="stable")
        key, at = key[order], active[order]
        old = rank[at]
        index = np.arange(len(at))
        new_group = np.r_[True, key[1:] != key[:-1]]
        old_group = np.r_[True, old[1:] != old[:-1]]
        group_start = np.maximum.accumulate(np.where(new_group, index, 0))
        parent_start = np.maximum.accumulate(np.where(old_group, index, 0))
        rank = rank.copy()
        rank[at] = old + group_start - parent_start
        alone = new_group & np.r_[new_group[1:], True]
        active = at[~alone]
        width *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    common = np.zeros(n + 1, np.int64)  # common[i]: of suffixes i-1 and i
    if rounds:
        pairs = np.flatnonzero(rounds[0][suffixes[1:]] == rounds[0][suffixes[:-1]]) + 1
        left, right, length = suffixes[pairs - 1], suffixes[pairs], np.zeros(len(pairs), np.int64)
        for level in range(len(rounds) - 1, -1, -1):
            a, b = left + length, right + length
            inside = np.maximum(a, b) < n
            same = inside & (rounds[level][np.where(inside, a, 0)] == rounds[level][np.where(inside, b, 0)])
            length += same * (1 << level)
        common[pairs] = length
    longest = np.empty(n, np.int64)
    longest[suffixes] = np.maximum(common[:-1], common[1:])
    return longest


def covered(lengths: np.ndarray) -> np.ndarray:
    """Positions that lie in any span [i, i + lengths[i])."""
    position = np.arange(len(lengths))
    return np.maximum.accumulate(position + lengths) > position if len(lengths) else np.zeros(0, bool)


def duplicate_lines(text: str) -> int:
    """Lines that hold a word and equal an earlier line of the text."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def _measured(texts: list[str], words: list[list[bytes]], min_repeat: int) -> Iterator[tuple]:
    """Rule measures of a block of texts; their words become symbols that no two texts share, so no repeat spans texts."""
    fresh = count()
    sizes = np.array([len(w) for w in words], np.int64)
    symbols = np.empty(int(sizes.sum()), np.int64)
    ends = np.cumsum(sizes)
    for own, end in zip(words, ends):
        numbers = defaultdict(fresh.__next__)
        symbols[end - len(own) : end] = np.fromiter(map(numbers.__getitem__, own), np.int64, len(own))
    longest = repeat_lengths(symbols)
    in_window = np.r_[0, np.cumsum(covered(np.where(longest >= WINDOW, WINDOW, 0)))]
    in_repeat = np.r_[0, np.cumsum(covered(np.where(longest >= min_repeat, longest, 0)))]
    for text, size, end in zip(texts, sizes, ends):
        start = end - size
        yield (
            int(size),
            len(text) - sum(map(text.count, SPACES)),
            sum(map(text.count, SYMBOLS)),
            duplicate_lines(text),
            int(in_window[end] - in_window[start]),
            int(in_repeat[end] - in_repeat[start]),
            int(longest[start:end].max()) if size else 0,
        )


def repetition_measures(docs: DataFrame, text: str = "text", keys: tuple[str, ...] = ("doc_id",), min_repeat: int = 13) -> DataFrame:
    """Per row of ``docs``: its ``keys`` columns and the measures the rules use.

    n_covered_words counts the words inside maximal repeats of ``min_repeat``
    words or more, longest_repeat the words of the longest one.  A null text
    counts as empty and has zeros; repeated rows are measured one by one.
    Everything happens inside the task that reads the text: nothing is shuffled.
    """

    def measure(texts: list[str]) -> list[pa.Array]:
        rows, block, block_words, held = [], [], [], 0
        for t in texts:
            own = t.encode().split()
            block.append(t)
            block_words.append(own)
            held += len(own)
            if held >= BLOCK_WORDS:
                rows += _measured(block, block_words, min_repeat)
                block, block_words, held = [], [], 0
        rows += _measured(block, block_words, min_repeat)
        return [pa.array(column, pa.int64()) for column in zip(*rows)]

    return add_from_text(docs, text, MEASURES, measure, list(keys))


def repetition_rules(
    docs: DataFrame,
    text: str = "text",
    keys: tuple[str, ...] = ("doc_id",),
    min_repeat: int = 13,
    max_covered: float = 0.3,
    max_repeat: int = 100,
) -> DataFrame:
    """Measures and verdict per row.

    ``base_failed``: fewer than 20 words, or over 30% of them in repeated 8-word
    windows.  ``kept`` is false for those, and for texts of which more than
    ``max_covered`` lies in maximal repeats of ``min_repeat`` words or more, or
    whose longest repeat exceeds ``max_repeat`` words.
    """
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    repetitive = (F.col("n_covered_words") > max_covered * F.col("n_words")) | (F.col("longest_repeat") > max_repeat)
    return (
        repetition_measures(docs, text, keys, min_repeat)
        .withColumn("base_failed", base)
        .withColumn("kept", ~F.col("base_failed") & ~repetitive)
    )


def judge_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return repetition_rules(documents(spark, tables_dir))
