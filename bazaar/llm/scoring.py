"""Log likelihood of whole documents under a recurrent language model.

The commonest words, which make up a fixed share of the training text, have symbols
of their own in the network; it predicts all others as one symbol, and their
counts share out its probability. Word counts cover all
training documents, and the network reads each of them once, from beginning to end. The
documents are dealt to a few rounds: in each, tasks train side by side from the same
weights on the documents they hold, and their weights are averaged afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm import recurrent
from bazaar.llm import text as tx
from bazaar.llm.components import stored

#: Share of all training words that the network tells apart; how many words that takes grows with the corpus.
COVERED = 0.8
#: Words that the network tells apart in any case.
LEAST_WORDS = 1022
HIDDEN = 24
OTHER = 1
#: Words whose counts every task holds, unless the network has more; the counts of rarer words are joined.
HELD_WORDS = 1 << 18
#: Symbols of the texts that a task scores side by side, about.
SIDE_BY_SIDE = 4 << 20
#: Symbols that a task learns from at once, about.
STREAM = 1 << 20
#: Weights are averaged in slices of so many numbers.
SLICE = 1 << 16
_BLOCK = 4 << 20


@dataclass(frozen=True)
class WordTable:
    """Sorted hashes of the commonest words, with their counts and symbols."""

    hashes: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray

    def find(self, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of every word, and whether it is there."""
        if not len(self.hashes):
            return np.zeros(len(hashed), np.int64), np.zeros(len(hashed), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashed), len(self.hashes) - 1)
        return at, self.hashes[at] == hashed


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = tx.lower(data)
    starts, ends, rows = tx.words(data, offsets)
    return tx.Hashes(data)(starts, ends), rows


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def flush() -> pa.RecordBatch:
        return pa.record_batch({"word": words.view(np.int64), "n": counts})

    for _, data, offsets in tx.blocks(batches, limit=_BLOCK):
        own, n = np.unique(_tokens(data, offsets)[0], return_counts=True)
        merged, place = np.unique(np.concatenate([words, own]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, n]), len(merged)).astype(np.int64)
        words = merged
        if len(words) > 1 << 21:
            yield flush()
            words, counts = words[:0], counts[:0]
    yield flush()


def network_words(n: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """How many of the commonest words the network tells apart, and the lowest count among them.

    ``words`` words occur ``n`` times each; the highest ``n`` comes first.
    """
    if not len(n):
        return 0, 1
    wanted, before, kinds = COVERED * (n * words).sum(), np.cumsum(n * words) - n * words, np.cumsum(words)
    last = np.flatnonzero(before < wanted)[-1]
    covering = kinds[last] - words[last] + int(np.ceil((wanted - before[last]) / n[last]))
    size = min(max(int(covering), LEAST_WORDS), int(kinds[-1]))
    return size, int(n[np.searchsorted(kinds, size)])


def _symbols(hashed: np.ndarray, rows: np.ndarray, table: WordTable) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all words with an end after each text, and the n + 1 offsets of the texts."""
    at, known = table.find(hashed)
    symbols = np.where(known, table.symbols[at] if len(table.symbols) else OTHER, OTHER)
    bounds = rows + np.arange(len(rows))
    found = np.full(len(hashed) + len(rows) - 1, recurrent.END)
    found[np.arange(len(hashed)) + np.repeat(np.arange(len(rows) - 1), np.diff(rows))] = symbols
    return found, bounds


def _streams(batches: Iterator[pa.RecordBatch], table: WordTable) -> Iterator[np.ndarray]:
    """Symbols of all texts, each whole, in streams of bounded size; a longer text is not cut."""
    held: list[np.ndarray] = []
    for _, data, offsets in tx.blocks(batches, limit=_BLOCK):
        held.append(_symbols(*_tokens(data, offsets), table)[0].astype(np.int32))
        if sum(map(len, held)) >= STREAM:
            yield np.concatenate(held)
            held = []
    if held:
        yield np.concatenate(held)


def _train(batches: Iterator[pa.RecordBatch], table: WordTable, code: recurrent.SymbolCode, weights: recurrent.Weights, rate: float) -> Iterator[pa.RecordBatch]:
    """What all texts of a task change in the weights, in slices; half precision is enough for a change."""
    learner, tokens = recurrent.Learner(weights, code, rate), 0
    for stream in _streams(batches, table):
        learner.read(stream)
        tokens += len(stream)
    if tokens:
        flat = np.concatenate([(array - weights[name]).ravel() for name, array in learner.weights.items()]).astype(np.float16)
        slices = [flat[a : a + SLICE].tobytes() for a in range(0, len(flat), SLICE)]
        yield pa.record_batch({"slice": pa.array(range(len(slices)), pa.int32()), "tokens": pa.array([tokens] * len(slices), pa.int64()), "numbers": pa.array(slices, pa.binary())})


def _average(parts: pd.DataFrame) -> pd.DataFrame:
    shares = parts["tokens"] / parts["tokens"].sum()
    mean = sum(np.frombuffer(numbers, np.float16) * np.float32(share) for share, numbers in zip(shares, parts["numbers"]))
    return pd.DataFrame({"slice": parts["slice"].iloc[:1], "numbers": [mean.tobytes()]})


def _changed(weights: recurrent.Weights, slices: pd.DataFrame) -> recurrent.Weights:
    flat = np.frombuffer(b"".join(slices.sort_values("slice")["numbers"]), np.float32)
    ends = np.cumsum([array.size for array in weights.values()])
    return {name: array + part.reshape(array.shape) for (name, array), part in zip(weights.items(), np.split(flat, ends[:-1]))}


def _score(batches: Iterator[pa.RecordBatch], table: WordTable, code: recurrent.SymbolCode, weights: recurrent.Weights) -> Iterator[pa.RecordBatch]:
    """Sums over the words of each text; many texts run through the network side by side."""
    logs = np.log10(np.append(table.counts, 0) + 1.0)
    held: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray]] = []

    def flush() -> Iterator[pa.RecordBatch]:
        lengths = np.concatenate([np.diff(bounds) for _, _, bounds in held])
        network = recurrent.score_texts(weights, code, np.concatenate([symbols for _, symbols, _ in held]), np.concatenate([[0], np.cumsum(lengths)])) / np.log(10)
        first = 0
        for rows, _, _ in held:
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(network[first : first + rows.num_rows])], names=[*rows.schema.names, "network"])
            first += rows.num_rows

    for rows, data, offsets in tx.blocks(batches):
        hashed, words = _tokens(data, offsets)
        at, known = table.find(hashed)
        symbols, bounds = _symbols(hashed, words, table)
        owner = np.repeat(np.arange(rows.num_rows), np.diff(words))
        own = np.where(known, logs[at], 0)
        other = known & (table.symbols[at] == OTHER) if len(table.symbols) else known
        rare = ~known
        lists = np.concatenate([[0], np.cumsum(np.bincount(owner[rare], minlength=rows.num_rows))]).astype(np.int32)
        columns = {
            "n_tokens": np.diff(bounds),
            "held_known": np.bincount(owner, known, rows.num_rows).astype(np.int64),
            "held_logs": np.bincount(owner, own, rows.num_rows).astype(np.float64),
            "other_logs": np.bincount(owner[other], own[other], rows.num_rows).astype(np.float64),
            "n_other": np.bincount(np.repeat(np.arange(rows.num_rows), np.diff(bounds)), symbols == OTHER, rows.num_rows).astype(np.int64),
            "rare": pa.ListArray.from_arrays(lists, hashed[rare].view(np.int64)),
        }
        names = [name for name in rows.schema.names if name != "text"]
        summed = pa.RecordBatch.from_arrays([*(rows.column(name) for name in names), *map(pa.array, columns.values())], names=[*names, *columns])
        held.append((summed, symbols.astype(np.int32), bounds))
        if sum(len(symbols) for _, symbols, _ in held) >= SIDE_BY_SIDE:
            yield from flush()
            held = []
    if held:
        yield from flush()


_SCORED = "n_tokens long, held_known long, held_logs double, other_logs double, n_other long, rare array<bigint>, network double"


def score_documents(docs: DataFrame, trains: str, id_column: str = "doc_id", text_column: str = "text", rounds: int = 3, rate: float = 0.02) -> DataFrame:
    """Log likelihood of every document under a model of those for which the column ``trains`` is true.

    Returns ``id_column, trains, n_tokens, n_known, train_tokens, base_score, score``.
    Tokens are words between blanks with A to Z in lower case, and one end for each text; a null text
    is empty. ``n_known`` counts tokens seen in training, ``base_score`` is the
    log10 likelihood by word counts with one added, ``score`` that of the network.
    Training documents are dealt to ``rounds`` by their text. Repeated rows
    count as often as they occur; without any training document all words are unknown.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(trains), F.lit(False)).alias("trains"), F.coalesce(text_column, F.lit("")).alias("text"))
    learning = texts.where("trains")
    counts = stored(learning.select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    kinds, words, ends = *counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first(), learning.count()
    often = counts.groupBy("n").agg(F.count("*").alias("words")).toPandas().sort_values("n", ascending=False)
    size, least = network_words(often["n"].to_numpy(np.int64), often["words"].to_numpy(np.int64))
    # The commonest words: all that occur often enough to be among so many.
    often = often[often["words"].cumsum() <= HELD_WORDS]["n"]
    least = min(least, int(often.min()) if len(often) else least)
    held = counts.where(F.col("n") >= least).toPandas().sort_values(["n", "word"], ascending=[False, True])
    held["symbol"] = np.where(np.arange(len(held)) < size, np.arange(len(held)) + 2, OTHER)
    own = held[held["symbol"] != OTHER]
    other_words, other_kinds = int(words - own["n"].sum()), int(kinds - len(own))
    frequency = np.zeros(size + 2)
    frequency[own["symbol"]] = own["n"]
    frequency[[recurrent.END, OTHER]] = ends, other_words
    held["hash"] = held["word"].to_numpy(np.int64).view(np.uint64)
    held = held.sort_values("hash")
    table = context.broadcast(WordTable(held["hash"].to_numpy(), held["n"].to_numpy(np.int64), held["symbol"].to_numpy(np.int64)))

    code = context.broadcast(recurrent.SymbolCode(frequency))
    weights = recurrent.new_weights(code.value, HIDDEN)
    for turn in range(rounds):
        own = learning.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == turn).select("text")
        start = context.broadcast(weights)
        trained = own.mapInArrow(lambda batches, start=start, rate=rate / (turn + 1): _train(batches, table.value, code.value, start.value, rate), "slice int, tokens long, numbers binary")
        slices = trained.groupBy("slice").applyInPandas(_average, "slice int, numbers binary").toPandas()
        if len(slices):
            weights = _changed(weights, slices)

    network = context.broadcast(weights)
    scored = texts.mapInArrow(lambda batches: _score(batches, table.value, code.value, network.value), f"id {dict(texts.dtypes)['id']}, trains boolean, {_SCORED}")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("rare_logs"))
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    total, all_kinds = words + ends, kinds + (ends > 0)
    end_log = float(np.log10(ends + 1))
    base = F.col("held_logs") + rare_logs + end_log - F.col("n_tokens") * float(np.log10(total + all_kinds + 1))
    score = F.col("network") + F.col("other_logs") + rare_logs - F.col("n_other") * float(np.log10(other_words + other_kinds + 1))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_column),
        F.col("trains").alias(trains),
        "n_tokens",
        (F.col("held_known") + F.coalesce("rare_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        score.alias("score"),
    )
