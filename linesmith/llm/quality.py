"""Text quality scores: ridge regression on random Fourier features of document statistics.

Cosines of random projections approximate a Gaussian kernel, so a linear fit on
them is a kernel fit whose size does not depend on the number of documents.
The normal equations are summed within partitions and then added up; isotonic
regression on rows left out of the fit turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesmith.llm.textbytes import ALNUM, SPACED, Texts, grams_of, map_texts, mixed, per_text, texts_of, words_of
from linesmith.session import checkpoint

_CODES = np.arange(256)
#: Byte classes whose shares of a text are features.
CLASSES = {
    "upper": (_CODES >= 65) & (_CODES <= 90),
    "digit": (_CODES >= 48) & (_CODES <= 57),
    "space": ~SPACED,
    "line_end": _CODES == 10,
    "symbol": np.isin(_CODES, list(b"#*$%&|<>{}[]\\^~_=+@/")),
    "mark": np.isin(_CODES, list(b"!?;:\"'()-")),
    "stop": np.isin(_CODES, list(b".,")),
    "other": ~ALNUM & SPACED,
    "not_ascii": _CODES >= 128,
}


def _distinct(hashes: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """How many different hashes each row has."""
    keys = np.sort((row.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=rows)


def statistics(texts: Texts) -> np.ndarray:
    """A row of numbers between about 0 and 2 for each text; an empty text has zeros."""
    size = np.diff(texts.offsets)
    words = words_of(texts, SPACED)
    count, pairs = np.diff(words.bounds), grams_of(words.hashes, 3)
    text = words.text
    share = [per_text(held[texts.data], texts.offsets) / np.maximum(size, 1) for held in CLASSES.values()]
    longest = np.zeros(texts.count)
    np.maximum.at(longest, text, words.end - words.start)
    return np.column_stack(
        [
            np.log1p(size) / 10,
            np.log1p(count) / 10,
            *share,
            per_text(words.end - words.start, words.bounds) / np.maximum(count, 1) / 10,
            np.log1p(longest) / 5,
            _distinct(words.hashes, text, texts.count) / np.maximum(count, 1),
            _distinct(pairs, text[: len(pairs)], texts.count) / np.maximum(count, 1),
        ]
    )


class QualityModel(NamedTuple):
    """Scaling of the statistics, the random features, their weights and the calibration steps."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.centre) / self.scale, -8, 8)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([np.ones(len(stats)), scaled, waves])

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.features(stats) @ self.weights, self.raw, self.calibrated)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(rows: DataFrame, products) -> np.ndarray:
    """Sum over all rows of what ``products(statistics, label)`` returns; one array leaves each partition."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(products(_matrix(b.column("stats")), b.column("label").to_numpy()) for b in batches if b.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    return sum(np.frombuffer(r["total"]) for r in rows.mapInArrow(add, "total binary").toLocalIterator())


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The nearest values that never fall, by pooling adjacent violators."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            (a, m, i), (b, n, j) = blocks[-2:]
            blocks[-2:] = [[(a * m + b * n) / (m + n), m + n, i + j]]
    return np.concatenate([np.full(int(n), value) for value, _, n in blocks]) if blocks else np.empty(0)


def fit(rows: DataFrame, waves: int = 256, width: float = 6.0, ridge: float = 1e-3, seed: int = 7) -> QualityModel | None:
    """Fit on rows of ``stats`` and a ``label`` from 0 to 1; None if there are none.

    A fifth of the rows, by a hash of their statistics, calibrates the scores
    that the others give.  ``width`` is the kernel's, in standard deviations.
    """
    moments = _summed(rows, lambda x, y: np.concatenate([[len(x)], x.sum(axis=0), (x * x).sum(axis=0), [y.sum()]]))
    if not isinstance(moments, np.ndarray):
        return None
    count, sums, squares = moments[0], *np.split(moments[1:-1], 2)
    centre, random = sums / count, np.random.default_rng(seed)
    scale = np.sqrt(np.maximum(squares / count - centre**2, 1e-6))
    directions = random.normal(0, 1 / width, (len(centre), waves))
    model = QualityModel(centre, scale, directions, random.uniform(0, 2 * np.pi, waves), *[np.zeros(1)] * 3)

    def calibrates(stats: np.ndarray) -> np.ndarray:
        return mixed(np.ascontiguousarray(stats).view(np.uint64).sum(axis=1)) % np.uint64(5) == 0

    def equations(stats: np.ndarray, label: np.ndarray) -> np.ndarray:
        fits = ~calibrates(stats)
        x = model.features(stats[fits])
        return np.concatenate([(x.T @ x).ravel(), x.T @ label[fits]])

    total = _summed(rows, equations)
    size = 1 + len(centre) + waves
    gram, target = total[:-size].reshape(size, size), total[-size:]
    weights = np.linalg.solve(gram + ridge * max(gram[0, 0], 1.0) * np.eye(size), target)
    model = model._replace(weights=weights)
    edges = np.linspace(-0.5, 1.5, 2001)

    def histogram(stats: np.ndarray, label: np.ndarray) -> np.ndarray:
        held = calibrates(stats)
        bin_ = np.searchsorted(edges, model.features(stats[held]) @ weights)
        return np.concatenate(
            [np.bincount(bin_, minlength=2002), np.bincount(bin_, label[held], minlength=2002)]
        ).astype(float)

    seen, positive = np.split(_summed(rows, histogram), 2)
    used = np.flatnonzero(seen)
    if not len(used):
        return model._replace(raw=np.array([0.0, 1.0]), calibrated=np.array([0.0, 1.0]))
    smoothed = isotonic(positive[used] / seen[used], seen[used])
    return model._replace(raw=np.concatenate([edges, [edges[-1]]])[used], calibrated=np.clip(smoothed, 0, 1))


def score_quality(
    docs: DataFrame, labels: DataFrame, learns: Column, max_rows: int = 200_000, keep=None
) -> DataFrame:
    """``docs`` with ``score``: how likely (0 to 1) its text would be labelled 1.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1; nulls are skipped, several
    for one document are averaged).  Only documents for which ``learns`` holds
    are learned from, at most about ``max_rows`` of them, chosen by a hash of
    their id.  Every whole text is scored from its own statistics alone; null
    and empty texts score as texts of size 0.  With nothing to learn from, all
    scores are 0.5.  A column of ``docs`` named ``score`` is replaced.
    """
    own = docs.drop("score", "stats", "learns")
    fields = "stats array<double>"
    stats = map_texts(own.withColumn("learns", learns), fields, _statistics_column, keep=["doc_id", "learns"])
    averages = labels.where("label is not null and doc_id is not null").groupBy("doc_id").agg(
        F.avg("label").cast("double").alias("label")
    )
    known = checkpoint(stats.where("learns").join(averages, "doc_id").select("doc_id", "stats", "label"), "labelled")
    share = min(1.0, max_rows / max(known.count(), 1))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).coalesce(32)
    model = fit(sample)

    def scored(piece: pa.RecordBatch) -> list[pa.Array]:
        stats = statistics(texts_of(piece.column("text")))
        return [pa.array(model.score(stats) if model else np.full(len(stats), 0.5))]

    return map_texts(own, "score double", scored, keep)


def _statistics_column(piece: pa.RecordBatch) -> list[pa.Array]:
    stats = statistics(texts_of(piece.column("text")))
    offsets = np.arange(len(stats) + 1, dtype=np.int32) * stats.shape[1]
    return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(stats.ravel()))]
