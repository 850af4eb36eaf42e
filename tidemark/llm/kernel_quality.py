"""A quality classifier on document statistics: random Fourier features, ridge regression, isotonic calibration.

Each text is reduced to the statistics named in ``STATISTICS``. Cosines of random projections of them approximate a
Gaussian kernel, so that a linear fit in these features can bend with the data. The normal equations of the fit are sums
over labelled rows: each partition adds up its own, and the sums meet row by row of the matrix. A third of the labelled
rows takes no part in the fit. It serves to calibrate the fitted values into probabilities that never fall as the fitted
value grows.

Null and empty texts have statistics of 0 and get a score like any other. A label is the mean of the labels that a
document has. Without labelled rows every score is 0.5. Repeated rows count, and get a score, each time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.batches import add_column

FEATURES = 256
KERNEL_WIDTH = 6.0  # in standard deviations
RIDGE = 1e-3  # for each labelled row
EXTREME = 6.0  # standard deviations; statistics further out count as this far
STEPS = 1000  # of the fitted value, in which labels are added up for calibration
WINDOW = 100  # words

STATISTICS = ["length", "upper", "digits", "punctuation", "symbols", "spaces", "other bytes", "word length", "distinct words",
              "common words", "distinct lines", "words a line", "capitals", "bare words", "repeated pairs"]
UPPER, LOWER, DIGIT, PUNCTUATION, SYMBOL, BLANK, OTHER = range(7)
KINDS = np.full(256, OTHER)
KINDS[33:127] = SYMBOL
KINDS[65:91], KINDS[97:123], KINDS[48:58] = UPPER, LOWER, DIGIT
KINDS[list(b".,;:!?'\"()-")] = PUNCTUATION
KINDS[[32, *range(9, 14)]] = BLANK


def statistics(text: str) -> list[float]:
    """The values of ``STATISTICS``. All but the length are shares or means, which a longer text doesn't change."""
    data = text.encode()
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    kinds = np.bincount(KINDS[np.frombuffer(data, np.uint8)], minlength=7) / len(data)
    windows = [words[at : at + WINDOW] for at in range(0, len(words), WINDOW)]
    lines = [line for line in data.split(b"\n") if line.strip()]
    n = len(words)
    return [
        float(np.log1p(n)), *kinds[[UPPER, DIGIT, PUNCTUATION, SYMBOL, BLANK, OTHER]].tolist(),
        sum(map(len, words)) / n,
        sum(len(set(window)) for window in windows) / n,
        sum(len(word) <= 3 for word in words) / n,
        len(set(lines)) / len(lines),
        float(np.log1p(n / len(lines))),
        sum(map(bytes.isupper, words)) / n,
        sum(map(bytes.isalpha, words)) / n,
        1 - sum(len(set(zip(window, window[1:]))) for window in windows) / max(1, n - len(windows)),
    ]


@dataclass
class Model:
    """Fitted weights, and the calibrated score at a rising series of fitted values."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    values: np.ndarray
    scores: np.ndarray

    def fitted(self, measured: np.ndarray) -> np.ndarray:
        return fourier_features(measured, self.centre, self.spread) @ self.weights

    def score(self, measured: np.ndarray) -> np.ndarray:
        return np.interp(self.fitted(measured), self.values, self.scores)


def fourier_features(measured: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    random = np.random.default_rng(12)
    frequencies = random.normal(0, 1 / KERNEL_WIDTH, (measured.shape[1], FEATURES))
    phases = random.uniform(0, 2 * np.pi, FEATURES)
    standard = np.clip((measured - centre) / spread, -EXTREME, EXTREME)
    return np.hstack([np.cos(standard @ frequencies + phases) * np.sqrt(2 / FEATURES), np.ones((len(measured), 1))])


def _matrix(measured: pa.Array) -> np.ndarray:
    return measured.flatten().to_numpy(zero_copy_only=False).reshape(len(measured), -1)


def add_statistics(documents: DataFrame, text: str = "text", name: str = "statistics") -> DataFrame:
    """``documents`` with the statistics of each text in a last column ``name``."""
    return add_column(documents, name, T.ArrayType(T.DoubleType()), text,
                      lambda texts: pa.array([statistics(value.as_py() or "") for value in texts], pa.list_(pa.float64())))


def _normal_equations(labelled: DataFrame, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """The sums of products of all features, with the label as the last one: one matrix, added up by its rows."""

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                features = fourier_features(_matrix(batch["statistics"]), centre, spread)
                features = np.column_stack([features, batch["label"].to_numpy(zero_copy_only=False)])
                total = total + features.T @ features
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total.tolist())], names=["row", "sums"])

    def add(rows: pa.Table) -> pa.Table:
        total = _matrix(rows["sums"].combine_chunks()).sum(0)
        return pa.table({"row": rows["row"][:1], "sums": pa.array([total.tolist()])})

    form = "row long, sums array<double>"
    partial = labelled.select("statistics", "label").mapInArrow(products, form)
    rows = partial.groupBy("row").applyInArrow(add, form).orderBy("row").collect()
    return np.array([row.sums for row in rows])


def pooled(values: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The closest series of scores that never falls, by pooling neighbours that do, at the mean value of each pool."""
    pools = []
    for value, label, weight in zip(values, labels, weights):
        pools.append((value * weight, label * weight, weight))
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = tuple(a + b for a, b in zip(pools[-1], last))
    sums = np.array(pools)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def fit(labelled: DataFrame, calibrating: Column) -> Model | None:
    """A model of the column ``label`` (0 to 1) by ``statistics``. Rows where ``calibrating`` holds only calibrate."""
    fitting = labelled.where(~calibrating)
    at = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    moments = fitting.agg(F.count("*"), *map(F.avg, at), *map(F.stddev_pop, at)).first()
    if not moments[0]:
        return None
    centre, spread = np.array(moments[1:], float).reshape(2, -1)
    spread[spread < 1e-9] = 1.0
    sums = _normal_equations(fitting, centre, spread)
    size = len(sums) - 1
    weights = np.linalg.solve(sums[:size, :size] + RIDGE * moments[0] / FEATURES * np.eye(size), sums[:size, size])
    model = Model(centre, spread, weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    fitted = labelled.where(calibrating).select("statistics", "label")
    fitted = _add_values(fitted, "value", model.fitted)
    step = F.round(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), "value")) * STEPS).cast("int")
    sums = fitted.groupBy(step.alias("step")).agg(F.avg("value"), F.avg("label"), F.count("*")).orderBy("step").collect()
    if sums:
        model.values, model.scores = pooled(*np.array([row[1:] for row in sums], float).T)
    return model


def _add_values(measured: DataFrame, name: str, compute: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    return add_column(measured, name, T.DoubleType(), "statistics",
                      lambda column: pa.array(compute(_matrix(column)) if len(column) else [], pa.float64()))


def score(measured: DataFrame, model: Model | None, name: str = "score") -> DataFrame:
    """``measured`` with the probability of label 1 in a last column ``name``."""
    if model is None:
        return measured.withColumn(name, F.lit(0.5))
    return _add_values(measured, name, model.score)
