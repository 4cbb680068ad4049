"""Quality classifier: regularised quadratic discriminant over statistics of a text.

Each class is a normal distribution of transformed text statistics. Its covariance is shrunk
towards the pooled covariance and towards a multiple of the identity, so it stays invertible.
A document's score comes from the difference of the two log-densities, computed from Mahalanobis
distances with Cholesky factors that are found once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fleetrisk.llm import text

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_STOP = np.isin(_BYTES, [ord(c) for c in ".,;:?"])
_SYMBOL = ~(_LETTER | _DIGIT | _STOP | text.SPACES)


def text_statistics(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Transformed statistics of each text, one row per text; empty texts give a row too."""
    starts, ends, rows = text.words(data, bounds)
    count = np.diff(rows)
    # a few words of ordinary text are added to each count, so that short texts are not extreme
    some = count + 10
    size = np.diff(bounds) + 60

    def total(marked: np.ndarray, edges: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(marked, dtype=np.int64)))[edges])

    share = lambda marks: total(marks[data], bounds) / size
    hashes = text.span_hashes(data, starts, ends)
    same = np.zeros(len(hashes), bool)
    same[1:] = hashes[1:] == hashes[:-1]
    same[rows[:-1][count > 0]] = False
    lengths = ends - starts
    plain = _LETTER[data[starts]]
    closed = _SYMBOL[data[ends - 1]]
    root = np.sqrt
    return np.column_stack([
        np.log1p(count) / 4,
        np.log1p((total(lengths, rows) + 50) / some),
        root(share(_UPPER)), root(share(_SYMBOL)), root(share(_DIGIT)), root(share(_STOP)),
        root(total(same, rows) / some),
        root(total(~plain, rows) / some),
        root(total(closed, rows) / some),
        root(total(_UPPER[data[starts]], rows) / some),
    ])


@dataclass(frozen=True)
class QualityModel:
    """Per class (bad, good): mean, inverse Cholesky factor of the covariance, log-determinant."""

    means: np.ndarray
    factors: np.ndarray
    log_dets: np.ndarray
    log_odds: float
    softness: float

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Chance of good quality, from 0 to 1."""
        density = [-0.5 * (np.square((statistics - mean) @ factor.T).sum(axis=1) + log_det)
                   for mean, factor, log_det in zip(self.means, self.factors, self.log_dets)]
        logit = (density[1] - density[0] + self.log_odds) / self.softness
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def fit_quality(documents: DataFrame, labels: DataFrame, learn_from: Column | None = None,
                pooled: float = 0.1, identity: float = 0.001, softness: float = 3.0) -> QualityModel | None:
    """Fit the classifier to all labelled documents.

    `documents` holds doc_id and text, `labels` doc_id and quality (1 good, 0 bad; others and
    nulls are ignored; of contradicting labels the lower counts). `learn_from` limits the rows by
    a condition on doc_id. `pooled` and `identity` are the shares of the pooled covariance and of
    the identity in each class's covariance; `softness` flattens the scores. Only sums reach the
    driver. Returns None if either class has no labelled document.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in text.slices(batches):
            found = text_statistics(data, bounds)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.FixedSizeListArray.from_arrays(
                pa.array(found.ravel()), found.shape[1]).cast(pa.list_(pa.float64()))], ["doc_id", "found"])

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            quality = batch["quality"].to_numpy()
            found = np.vstack(batch["found"].to_numpy(zero_copy_only=False)) if len(quality) else None
            for label in np.unique(quality):
                x = found[quality == label]
                x = np.column_stack([np.ones(len(x)), x])
                sums = (x.T @ x).ravel()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(sums), label)), pa.array(np.arange(len(sums))), pa.array(sums)],
                    ["quality", "place", "total"])

    text.bound_batches(documents.sparkSession)
    known = labels.filter("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("long").alias("quality"))
    rows = documents.select("doc_id", "text")
    if learn_from is not None:
        rows, known = rows.filter(learn_from), known.filter(learn_from)
    sums = (rows.mapInArrow(measure, "doc_id long, found array<double>").join(known, "doc_id")
            .select("quality", "found").mapInArrow(moments, "quality long, place long, total double")
            .groupBy("quality", "place").agg(F.sum("total")).collect())
    by_class = [np.array([t for _, _, t in sorted(r for r in map(tuple, sums) if r[0] == label)]) for label in (0, 1)]
    if not all(len(x) for x in by_class):
        return None
    counts, means, spreads = [], [], []
    for flat in by_class:
        full = flat.reshape(int(len(flat) ** 0.5), -1)
        counts.append(full[0, 0])
        means.append(full[0, 1:] / full[0, 0])
        spreads.append(full[1:, 1:] / full[0, 0] - np.outer(means[-1], means[-1]))
    common = (counts[0] * spreads[0] + counts[1] * spreads[1]) / sum(counts)
    unit = np.eye(len(common)) * max(np.trace(common) / len(common), 1e-9)
    factors, log_dets = [], []
    for spread in spreads:
        spread = (1 - identity) * ((1 - pooled) * spread + pooled * common) + identity * unit
        factor = np.linalg.cholesky(spread)
        factors.append(np.linalg.inv(factor))
        log_dets.append(2 * np.log(np.diag(factor)).sum())
    return QualityModel(np.array(means), np.array(factors), np.array(log_dets),
                        float(np.log(counts[1] / counts[0])), softness)


def drop_poor(documents: DataFrame, model: QualityModel | None, least: float) -> DataFrame:
    """Documents without those that score under `least`; all columns stay. Without a model all stay."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in text.slices(batches):
            yield batch.filter(pa.array(model.score(text_statistics(data, bounds)) >= least))

    return documents.mapInArrow(keep, documents.schema) if model else documents


def score_quality(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add `score`, from 0 to 1, to documents that hold a text.

    Other columns stay, but an earlier `score` is replaced. Null and empty texts are scored like
    any other. Without a model every score is 0.5.
    """
    documents = documents.drop("score")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in text.slices(batches):
            scores = (model.score(text_statistics(data, bounds)) if model
                      else np.full(batch.num_rows, 0.5))
            yield batch.append_column("score", pa.array(scores))

    return documents.mapInArrow(add, StructType([*documents.schema.fields, StructField("score", DoubleType())]))
