"""Language mixtures of documents by expectation-maximisation.

Every language has a model of letter trigrams, counted over all labelled
documents. A document is a mixture of languages: its proportions are estimated
from the trigram likelihoods of its words, first with all languages, then with
the one, two, three ... strongest. A larger set has to raise the likelihood by more
than a penalty for each language, so a few foreign names add no language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm import text as tx

UNDETERMINED = "und"
BITS = 16
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


@dataclass(frozen=True)
class LanguageModel:
    """Names of the languages and the log probability of each hashed trigram in each."""

    languages: list[str]
    log_p: np.ndarray


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed trigrams of all words, each with a blank on either side; their word's start; words by row."""
    data = tx.lower(data)
    starts, ends, rows = tx.words(data, offsets, ~_LETTERS)
    lengths = ends - starts
    total = int(lengths.sum())
    firsts = np.cumsum(lengths) - lengths
    at = np.arange(total) + np.repeat(starts - firsts, lengths)
    middle = data[at].astype(np.uint32)
    before, after = np.roll(middle, 1), np.roll(middle, -1)
    before[firsts] = 0
    after[firsts + lengths - 1] = 0
    grams = (((before << np.uint32(16)) | (middle << np.uint32(8)) | after) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
    return grams, firsts, rows


def learn_languages(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang") -> LanguageModel:
    """Trigram models of all languages in ``lang_column``; rows with a null text or language are passed over."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for rows, data, offsets in tx.blocks(batches):
            grams, firsts, bounds = _words(data, offsets)
            ends = np.append(firsts, len(grams))[bounds]
            langs = rows.column("lang").to_pylist()
            for k, lang in enumerate(langs):
                if ends[k] < ends[k + 1]:
                    counts.setdefault(lang, np.zeros(1 << BITS, np.int64))
                    counts[lang] += np.bincount(grams[ends[k] : ends[k + 1]], minlength=1 << BITS)
        for lang, n in counts.items():
            some = np.flatnonzero(n)
            yield pa.record_batch({"lang": pa.array([lang] * len(some), pa.string()), "gram": some.astype(np.int32), "n": n[some]})

    rows = labelled.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text")).where("lang is not null and text is not null")
    counts = rows.mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), 1 << BITS), 0.5)
    np.add.at(table, (np.searchsorted(languages, counts["lang"]), counts["gram"].to_numpy()), counts["n"].to_numpy())
    return LanguageModel(languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def mixtures(likelihood: np.ndarray, rows: np.ndarray, penalty: float, passes: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of every row with words, and the log likelihood of each language alone.

    ``likelihood`` has a line for each language and a column for each word, as logs;
    ``rows`` holds the first word of every row.
    """
    languages, total = likelihood.shape
    n = np.diff(np.append(rows, total))
    alone = np.add.reduceat(likelihood, rows, axis=1, dtype=np.float64)
    top = likelihood.max(axis=0)
    odds = np.exp(likelihood - top)
    top = np.add.reduceat(top, rows, dtype=np.float64)

    def fit(shares: np.ndarray, passes: int) -> np.ndarray:
        for _ in range(passes):
            parts = odds * np.repeat(shares, n, axis=1)
            parts /= np.maximum(parts.sum(axis=0), 1e-30)
            shares = np.add.reduceat(parts, rows, axis=1) / n.astype(np.float32)
        return shares

    shares = fit(np.full((languages, len(rows)), 1 / languages, np.float32), passes)
    order = np.argsort(np.argsort(-(shares + 1e-9 * np.exp(alone - alone.max(axis=0))), axis=0, kind="stable"), axis=0, kind="stable")
    best = (np.arange(languages)[:, None] == alone.argmax(axis=0)).astype(np.float32)
    value = alone.max(axis=0) - penalty * np.log(n + 1)
    for size in range(2, languages + 1):
        # Only rows whose next language holds a word's worth can gain by it.
        own = np.flatnonzero((shares * n > 0.5).sum(axis=0) >= size)
        if not len(own):
            break
        words = np.repeat(np.isin(np.arange(len(rows)), own), n)
        some = np.where(order[:, own] < size, shares[:, own], 0)
        bounds = np.cumsum(n[own]) - n[own]
        part = odds[:, words]
        for _ in range(passes // 2):
            joint = part * np.repeat(some, n[own], axis=1)
            joint /= np.maximum(joint.sum(axis=0), 1e-30)
            some = np.add.reduceat(joint, bounds, axis=1) / n[own].astype(np.float32)
        mixed = np.log(np.maximum((part * np.repeat(some, n[own], axis=1)).sum(axis=0), 1e-30))
        gained = top[own] + np.add.reduceat(mixed, bounds, dtype=np.float64) - size * penalty * np.log(n[own] + 1)
        better = gained > value[own]
        best[:, own[better]] = some[:, better]
        value[own[better]] = gained[better]
    return best, alone


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text", penalty: float = 3.0) -> DataFrame:
    """``docs`` with the columns ``lang_pred``, ``score`` and ``lang_shares``.

    ``lang_pred`` is the language with the largest share, ``score`` its share,
    lowered where the trigrams leave another language possible; ``lang_shares`` maps
    every language found to its share. A text that is null or has no letter gets
    ``und``, 0 and an empty map, as all texts do if the model has no language.
    Ties go to the first language by name. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("lang_pred", "score", "lang_shares")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for rows, data, offsets in tx.blocks(batches, text_column):
            found = np.full(rows.num_rows, -1)
            score = np.zeros(rows.num_rows)
            shares = np.zeros((len(model.languages), rows.num_rows), np.float32)
            grams, firsts, bounds = _words(data, offsets)
            some = np.flatnonzero(np.diff(bounds))
            if len(some) and model.languages:
                likelihood = np.stack([np.add.reduceat(log_p[grams], firsts) for log_p in model.log_p])
                best, alone = mixtures(likelihood, bounds[some], penalty)
                shares[:, some] = best
                found[some] = best.argmax(axis=0)
                ratio = np.exp(np.minimum(alone - alone[found[some], np.arange(len(some))], 0))
                doubt = np.where(best > 0, 0, ratio).sum(axis=0)
                score[some] = best.max(axis=0) / (1 + doubt)
            ascii_letters = np.concatenate([[0], np.cumsum((data | 32) - ord("a") < 26)])
            for k in np.flatnonzero((found >= 0) & (ascii_letters[offsets[1:]] == ascii_letters[offsets[:-1]])):
                if not any(map(str.isalpha, rows.column(text_column)[k].as_py())):
                    found[k], score[k], shares[:, k] = -1, 0, 0
            names = np.array([*model.languages, UNDETERMINED], dtype=object)[found]
            maps = [[(model.languages[i], float(column[i])) for i in np.flatnonzero(column > 0)] for column in shares.T]
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(names, pa.string()), pa.array(np.clip(score, 0, 1)), pa.array(maps, pa.map_(pa.string(), pa.float64()))],
                names=[*rows.schema.names, "lang_pred", "score", "lang_shares"],
            )

    added = T.StructType().add("lang_pred", "string").add("score", "double").add("lang_shares", T.MapType(T.StringType(), T.DoubleType()))
    return kept.mapInArrow(predict, T.StructType([*kept.schema.fields, *added.fields]))
