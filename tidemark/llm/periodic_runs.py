"""Finds stretches of a text that repeat the same words over and over, and collapses each to its first period.

A run is a stretch of words in which words one period apart are equal. It lasts at least ``MIN_PERIODS`` times its
smallest period and ``MIN_WORDS`` words, and no neighbouring word continues it.

Runs are found by seed and extension along diagonals. The shortest run still repeats ``SEED`` words one period later, so
n-grams of that length are indexed, and two occurrences a lag apart are a seed. A seed is extended both ways while words
that far apart stay equal, and a table of how far each lag is already covered keeps any stretch from being extended
twice. Longer periods guarantee longer overlaps, so seeds double in length with them: a run's seed is at least as long
as its period, which makes its next occurrence exactly one period away. Thus only neighbouring occurrences are
compared, never all pairs, however often a phrase occurs.

Null and empty texts have no runs. Words are separated by ASCII white space, and case matters.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidemark.llm.batches import add_column

MIN_PERIODS = 4
MIN_WORDS = 6
SEED = 5  # words: the shortest run has six of period one

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
FOUND = T.StructType([T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])
ARROW_RUN = pa.struct([(name, pa.int64()) for name in RUN.names])


def _names(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, bool]:
    """Number equal pairs alike. Also the distance to the next equal pair (0: none), and whether any are equal."""
    key = first * (int(second.max()) + 1) + second
    order = np.argsort(key, kind="stable")
    ordered = key[order]
    same = ordered[1:] == ordered[:-1]
    names, lag = np.zeros(len(key), np.int64), np.zeros(len(key), np.int64)
    names[order[1:]] = np.cumsum(~same)
    lag[order[:-1]] = np.where(same, order[1:] - order[:-1], 0)
    return names, lag, bool(same.any())


def _equal_words(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many words from ``at`` on, in the direction ``step``, equal the words ``lag`` later."""
    limit = len(words) - lag - at if step > 0 else at + 1
    done, size = 0, 64
    while done < limit:
        size = min(2 * size, limit - done)
        block = np.arange(at + step * done, at + step * (done + size), step)
        differ = np.flatnonzero(words[block] != words[block + lag])
        if len(differ):
            return done + int(differ[0])
        done += size
    return limit


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of a text, given as word numbers: start, length and smallest period, in order."""
    runs = []
    if len(words) < MIN_WORDS:
        return runs
    two, _, _ = _names(words[:-1], words[1:])
    four, _, repeated = _names(two[:-2], two[2:])
    if not repeated:
        return runs
    seeds, lag, repeated = _names(four[:-1], words[4:])
    shortest, longest = 1, SEED
    while repeated:
        covered = defaultdict(int)
        for at in np.flatnonzero((lag >= shortest) & (lag <= longest)).tolist():
            period = int(lag[at])
            if at < covered[period]:
                continue
            start = at - _equal_words(words, at - 1, period, -1)
            end = at + _equal_words(words, at, period, 1)
            covered[period] = end
            length = end + period - start
            if length >= max(MIN_WORDS, MIN_PERIODS * period):
                runs.append((start, length, period))
        shortest = longest + 1
        if len(seeds) <= longest or MIN_PERIODS * shortest > len(words):
            break
        seeds, lag, repeated = _names(seeds[:-longest], seeds[longest:])
        longest *= 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _collapse(text: str | None) -> tuple[list[tuple[int, int, int]], str]:
    words = (text or "").encode().split()
    numbers = defaultdict(count().__next__)
    runs = find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return runs, b" ".join(words).decode()


def collapse_runs(documents: DataFrame, text: str = "text", name: str = "repetition") -> DataFrame:
    """``documents`` with a last column ``name`` that holds the ``runs`` of each text and the ``collapsed`` text.

    ``runs`` have ``start`` (a word number from 0), ``length`` and ``period`` in words, by start, then period. The
    collapsed text has its words joined by one blank, without those that a run repeats after its first period.
    """

    def find(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for value in texts:
            found, kept = _collapse(value.as_py())
            runs.append([dict(zip(RUN.names, run)) for run in found])
            collapsed.append(kept)
        return pa.StructArray.from_arrays([pa.array(runs, pa.list_(ARROW_RUN)), pa.array(collapsed, pa.string())],
                                          names=FOUND.names)

    return add_column(documents, name, FOUND, text, find)
