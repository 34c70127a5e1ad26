"""Document quality by a regularised quadratic discriminant.

A text becomes a few transformed statistics (length, letter case, punctuation, symbols,
repetition).  Each quality class is a Gaussian over them whose covariance is shrunk towards
its diagonal, so that rare classes and near-constant statistics stay invertible.  The
class means and products are summed by Spark over all labelled rows; their Cholesky factors are kept
with the model, and a score is the difference of two Mahalanobis log-densities, mapped to a
probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.llm.calibration import Logistic, fit_logistic
from docshift.llm.text import SPACED, runs, shingles, words

STATISTICS = ("length", "word_length", "upper", "digits", "sentence_marks", "symbols", "lines", "new_words", "new_phrases")
#: Labelled rows, at most, on which the last step (two numbers) is fitted.
CALIBRATION_ROWS = 50_000


def _class_of_byte(b: int) -> int:
    char = chr(b)
    if b >= 0x80:
        return 0
    return 1 if char.isupper() else 2 if char.isdigit() else 3 if char in ".,;:'\"-()?" else 4 if b == 10 else 5 if b > 32 and not char.isalnum() else 0


_CLASSES = np.array([_class_of_byte(b) for b in range(256)])


def statistics(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of transformed statistics per text; an empty text has the same defined row always."""
    n = len(bounds) - 1
    found = words(data, bounds, SPACED)
    count = np.bincount(found.row, minlength=n)
    size = np.diff(bounds)
    kinds = np.zeros((6, n))
    kind = _CLASSES[data]
    at = np.flatnonzero(kind)
    np.add.at(kinds, (kind[at], np.searchsorted(bounds, at, side="right") - 1), 1)
    share = lambda part, whole: np.log((part + 0.1) / (whole + 10))
    distinct = [np.bincount(shingles(found, n, k)[0], minlength=n) for k in (1, 3)]
    return np.stack(
        [
            np.log1p(count),
            np.log((size + 1) / (count + 1)),
            *(share(kinds[k], size) for k in range(1, 6)),
            np.log((distinct[0] + 1) / (count + 1) ** 0.8),
            np.log((distinct[1] + 1) / (count + 1)),
        ],
        1,
    )


class QualityModel(NamedTuple):
    means: np.ndarray  # by class 0, 1
    factors: np.ndarray  # inverses of the covariances' Cholesky factors
    offset: float
    scale: Logistic

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the better class."""
        return self.scale(self.difference(x))

    def difference(self, x: np.ndarray) -> np.ndarray:
        far = [(((x - m) @ f.T) ** 2).sum(1) for m, f in zip(self.means, self.factors, strict=True)]
        raw = (far[0] - far[1]) / 2 + self.offset
        return np.sign(raw) * np.log1p(np.abs(raw))


def with_statistics(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The named columns of the documents and one double column per statistic of ``text``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in runs(batch):
                x = statistics(data, bounds)
                yield pa.record_batch([*(part.column(c) for c in columns), *(pa.array(v) for v in x.T)], [*columns, *STATISTICS])

    source = docs.select(*columns, "text")
    kept = ", ".join(f"`{c}` {source.schema[c].dataType.simpleString()}" for c in columns)
    return source.mapInArrow(measure, f"{kept}, " + ", ".join(f"{s} double" for s in STATISTICS))


def fit(rows: DataFrame, shrinkage: float = 0.05) -> QualityModel:
    """A model from rows with the statistics and ``quality`` (0 or 1; others are ignored).

    A class without rows takes the other's place, so that every text scores by the prior alone.
    """
    rows = rows.where("quality in (0, 1)")
    pairs = list(combinations_with_replacement(range(len(STATISTICS)), 2))
    sums = rows.groupBy("quality").agg(
        F.count("*"),
        *(F.sum(s) for s in STATISTICS),
        *(F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])) for i, j in pairs),
    )
    by_class = {r[0]: np.array(r[1:], float) for r in sums.collect()}
    k = len(STATISTICS)
    if not by_class:
        return QualityModel(np.zeros((2, k)), np.stack([np.eye(k)] * 2), 0.0, Logistic(1.0, 0.0))
    means, factors, logs, counts = [], [], [], []
    for label in (0, 1):
        own = by_class.get(label, by_class.get(1 - label))
        mean = own[1 : k + 1] / own[0]
        cov = np.zeros((k, k))
        for (i, j), v in zip(pairs, own[k + 1 :], strict=True):
            cov[i, j] = cov[j, i] = v / own[0] - mean[i] * mean[j]
        cov = (1 - shrinkage) * cov + np.diag(shrinkage * np.diag(cov) + 1e-3)
        factor = np.linalg.cholesky(cov)
        means.append(mean)
        factors.append(np.linalg.inv(factor))
        logs.append(np.log(np.diag(factor)).sum())
        counts.append(by_class[label][0] if label in by_class else 0.5)
    model = QualityModel(np.array(means), np.array(factors), logs[0] - logs[1] + np.log(counts[1] / counts[0]), Logistic(1.0, 0.0))
    share = min(1.0, CALIBRATION_ROWS / sum(counts))
    seen = rows.sample(share, seed=7).limit(CALIBRATION_ROWS).select("quality", *STATISTICS).toPandas()
    x = seen[list(STATISTICS)].to_numpy()
    return model._replace(scale=fit_logistic(model.difference(x), seen["quality"].to_numpy()))


def scored(rows: DataFrame, model: QualityModel, columns: list[str]) -> DataFrame:
    """The named columns of rows with statistics, and ``score``."""

    def score(batches):
        for batch in batches:
            x = np.stack([batch.column(s).to_numpy() for s in STATISTICS], 1)
            yield pa.record_batch([*(batch.column(c) for c in columns), pa.array(model.score(x))], [*columns, "score"])

    kept = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in columns)
    return rows.mapInArrow(score, f"{kept}, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float) -> DataFrame:
    """The documents, whole, whose text scores at least ``least``."""

    def keep(batches):
        for batch in batches:
            for part, data, bounds in runs(batch):
                yield part.filter(pa.array(model.score(statistics(data, bounds)) >= least))

    return docs.mapInArrow(keep, docs.schema)
