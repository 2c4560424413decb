"""Text quality by a linear classifier on naive Bayes features.

A text is the set of its byte trigrams, plus marks for words and lines that
repeat the one before. Each gram is scaled by how much more often good texts
have it than bad ones (counted over all labelled texts), and a hinge-loss model is
fitted on the scaled grams by dual coordinate descent, one text at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm import text as tx
from bazaar.llm.components import stored

BITS = 18
_SAME_WORD, _SAME_LINE, _EMPTY = 0, 1, 2
_LINE_ENDS = np.zeros(256, bool)
_LINE_ENDS[[10, 13]] = True


@dataclass(frozen=True)
class QualityModel:
    """Weight and squared scale of every gram, and slope and offset from margins to probabilities."""

    weights: np.ndarray
    slope: float
    offset: float


def gram_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams of every row, and the n + 1 offsets of the rows; an empty row has one mark."""
    wide = data.astype(np.uint32)
    codes = np.zeros(len(data), np.uint32)
    if len(data) > 2:
        codes[:-2] = (((wide[:-2] << 16) | (wide[1:-1] << 8) | wide[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
    hashes = tx.Hashes(data)
    marks = []
    for mark, separators in ((_SAME_WORD, tx._SPACES), (_SAME_LINE, _LINE_ENDS)):
        starts, ends, rows = tx.words(data, offsets, separators)
        hashed = hashes(starts, ends)
        again = np.append(False, hashed[1:] == hashed[:-1]) if len(hashed) else np.zeros(0, bool)
        again[rows[:-1][np.diff(rows) > 0]] = False
        marks.append(np.add.reduceat(np.append(again, False), rows[:-1]) * (np.diff(rows) > 0) > 0)
    found = []
    for k, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        own = [mark for mark, rows in zip((_SAME_WORD, _SAME_LINE), marks) if rows[k]]
        own += [_EMPTY] * (end - start < 3)
        found.append(np.union1d(codes[start : max(end - 2, start)], np.array(own, np.uint32)))
    return np.concatenate(found), np.concatenate([[0], np.cumsum([len(x) for x in found])])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << BITS), np.int64)
    for rows, data, offsets in tx.blocks(batches):
        grams, bounds = gram_sets(data, offsets)
        good = np.repeat(rows.column("label").to_numpy(zero_copy_only=False) == 1, np.diff(bounds))
        counts[1] += np.bincount(grams[good], minlength=1 << BITS)
        counts[0] += np.bincount(grams[~good], minlength=1 << BITS)
    some = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch({"gram": some.astype(np.int32), "bad": counts[0][some], "good": counts[1][some]})


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in tx.blocks(batches):
        grams, bounds = gram_sets(data, offsets)
        sets = pa.ListArray.from_arrays(bounds.astype(np.int32), grams.astype(np.int32))
        yield pa.record_batch({"place": rows.column("place"), "label": rows.column("label"), "grams": sets})


def dual_descent(rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, size: int, cost: float, passes: int, seed: int = 1) -> np.ndarray:
    """Weights of the L2-regularised hinge-loss model over sparse rows of unit length."""
    weights = np.zeros(size)
    dual = np.zeros(len(rows))
    order = np.arange(len(rows))
    random = np.random.default_rng(seed)
    for _ in range(passes):
        random.shuffle(order)
        for k in order:
            at, value, sign = rows[k], values[k], signs[k]
            gradient = sign * (weights[at] @ value) - 1
            new = min(max(dual[k] - gradient, 0.0), cost)
            if new != dual[k]:
                weights[at] += (new - dual[k]) * sign * value
                dual[k] = new
    return weights


def _unit(values: np.ndarray) -> np.ndarray:
    return values / max(np.sqrt(values @ values), 1e-12)


def _chosen(labelled: DataFrame, rows: int) -> DataFrame:
    """The ``rows`` ids with the smallest hashes, from ``(id, label)`` alone."""
    labelled = stored(labelled.withColumn("place", F.xxhash64("id")))
    # Twice as many as wanted lie below this bound, whatever the size of the table: few rows meet in one task.
    share = min((2 * rows + 1000) / max(labelled.count(), 1), 1.0)
    below = labelled.where(F.col("place") <= int(share * ((1 << 64) - 2048)) - (1 << 63))
    return below.distinct().orderBy("place", "label").limit(rows)


def learn_quality(docs: DataFrame, labels: DataFrame, text_column: str = "text", label_column: str = "label", id_column: str = "doc_id", fit_rows: int = 16_384, cost: float = 1.0, passes: int = 8) -> QualityModel:
    """A model of ``label_column`` (1 good, 0 bad) in ``labels``, from the texts of the same ids in ``docs``.

    Gram counts cover all labelled rows, each as often as it occurs. The linear model is fitted on
    at most ``fit_rows`` ids, those with the smallest hashes; a quarter of these is left out of the fit
    and turns margins into probabilities. Rows with a null id or label are passed over;
    a null text is an empty one. An id with both labels counts as good and as bad.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    labels = labels.where(F.col(label_column).isin(0, 1)).select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
    # The one join that moves texts, done alike at every size.
    counted = texts.join(labels.hint("merge"), "id").select("text", "label")
    counts = counted.mapInArrow(_count, "gram int, bad long, good long").groupBy("gram").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas()
    smooth = np.ones((2, 1 << BITS))
    smooth[:, counts["gram"]] += counts[["bad", "good"]].to_numpy().T
    ratio = np.log(smooth[1] / smooth[1].sum()) - np.log(smooth[0] / smooth[0].sum())

    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values(["place", "label"])
        grams = list(sample["grams"])
        values = [_unit(ratio[own]).astype(np.float32) for own in grams]
        signs = np.where(sample["label"] == 1, 1.0, -1.0)
        spared = np.arange(len(signs)) % 4 == 3
        fitted = np.flatnonzero(~spared)
        weights = dual_descent([grams[k] for k in fitted], [values[k] for k in fitted], signs[fitted], 1 << BITS, cost, passes)
        margins = np.array([weights[own] @ value for own, value in zip(grams, values)])
        slope, offset = _calibrate(margins[spared], signs[spared] > 0)
        return pd.DataFrame({"weights": [weights.tobytes()], "slope": [slope], "offset": [offset]})

    sample = texts.join(F.broadcast(_chosen(texts.select("id").join(labels, "id"), fit_rows)), "id").select("place", "label", "text")
    # Texts become gram sets block by block, so that the fit never holds their bytes.
    sample = sample.mapInArrow(_grams, "place long, label int, grams array<int>").dropDuplicates(["place", "label"])
    fitted = sample.groupBy().applyInPandas(fit, "weights binary, slope double, offset double").first()
    if fitted is None:
        return QualityModel(np.ones((2, 1 << BITS)), 0.0, 0.0)
    return QualityModel(np.stack([ratio * np.frombuffer(fitted["weights"]), ratio**2]), fitted["slope"], fitted["offset"])


def _calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Logistic slope and offset by Newton's method, with targets kept off 0 and 1."""
    if not len(margins):
        return 1.0, 0.0
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    inputs = np.stack([margins, np.ones(len(margins))])
    factors = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(factors @ inputs, -30, 30)))
        slopes = inputs @ (target - p) - 1e-3 * factors
        factors = factors + np.linalg.solve((inputs * (p * (1 - p))) @ inputs.T + 1e-3 * np.eye(2), slopes).clip(-5, 5)
    return float(factors[0]), float(factors[1])


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that a text is good; null counts as empty.

    An existing column ``score`` is replaced. A model without labelled rows gives 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights.astype(np.float32), model.slope, model.offset))
    kept = docs.drop("score")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, slope, offset = shared.value
        for rows, data, offsets in tx.blocks(batches, text_column):
            grams, bounds = gram_sets(data, offsets)
            margins = np.add.reduceat(weights[0][grams], bounds[:-1]) / np.sqrt(np.add.reduceat(weights[1][grams], bounds[:-1])).clip(1e-9)
            score = 1 / (1 + np.exp(-np.clip(slope * margins + offset, -500, 500)))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(score.astype(np.float64))], names=[*rows.schema.names, "score"])

    return kept.mapInArrow(predict, T.StructType([*kept.schema.fields, T.StructField("score", T.DoubleType())]))
