"""Passages of benchmark items in training documents, by suffix arrays.

Each task sorts the word suffixes of its documents, a shard at a time, and
looks up every suffix of every benchmark item by binary search. The longest match
of a suffix and the places where it occurs follow from its neighbours in the sorted
order. Words that no item has end a match, so only suffixes that begin with enough
known words are sorted.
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

#: Benchmark text that one search holds in memory; a larger benchmark is searched part by part.
PART_BYTES = 16 << 20

_SEPARATORS = np.ones(256, bool)
_SEPARATORS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


@dataclass(frozen=True)
class Items:
    """Benchmark items as word numbers from 1, cut into windows.

    ``first`` and ``last`` hold the lowest and highest suffix that begins with each
    window, ``lengths`` its words, ``item`` its item and ``place`` its first word there.
    """

    ids: list
    vocabulary: np.ndarray
    first: np.ndarray
    last: np.ndarray
    lengths: np.ndarray
    item: np.ndarray
    place: np.ndarray


def _hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = tx.lower(data)
    starts, ends, rows = tx.words(data, offsets, _SEPARATORS)
    return tx.Hashes(data)(starts, ends), rows


def _keys(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int, fill: int = 0) -> np.ndarray:
    """The first ``width`` words from each start as strings that sort like the words."""
    steps = np.arange(width)
    numbers = words[np.minimum(starts[:, None] + steps, max(len(words) - 1, 0))] if len(starts) else np.zeros((0, width), np.int64)
    numbers = np.where(steps < lengths[:, None], numbers, fill).astype(">u4")
    return np.ascontiguousarray(numbers).view(f"S{4 * width}").ravel()


def cut_items(ids: list, texts: list[str | None], window: int) -> Items:
    """All windows of ``window`` words; an item of fewer words is one window, one of none has none."""
    hashed, bounds = _hashed_words(*tx.text_bytes(pa.array(texts, pa.large_string())))
    vocabulary, words = np.unique(hashed, return_inverse=True)
    n = np.diff(bounds)
    count = np.where(n >= window, n - window + 1, np.minimum(n, 1))
    item = np.repeat(np.arange(len(n)), count)
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    lengths = np.minimum(n, window)[item]
    starts = bounds[item] + place
    words = words.astype(np.int64) + 1
    return Items(ids, vocabulary, _keys(words, starts, lengths, window), _keys(words, starts, lengths, window, 0xFFFFFFFF), lengths, item, place)


class SuffixArray:
    """Sorted word suffixes of a shard, as deep as a window.

    Left out are suffixes that begin with fewer than ``least`` words known to
    the benchmark: none of its windows can match there.
    """

    def __init__(self, hashed: np.ndarray, rows: np.ndarray, vocabulary: np.ndarray, least: int, window: int) -> None:
        at = np.minimum(np.searchsorted(vocabulary, hashed), max(len(vocabulary) - 1, 0))
        known = vocabulary[at] == hashed if len(vocabulary) else np.zeros(len(hashed), bool)
        # A run of known words ends at an unknown word or with the text.
        at_word = np.arange(len(hashed))
        unknown = np.append(np.flatnonzero(~known), len(hashed))
        run = np.minimum(unknown[np.searchsorted(unknown, at_word)], np.repeat(rows[1:], np.diff(rows))) - at_word
        starts = np.flatnonzero(known & (run >= least))
        keys = _keys(at.astype(np.int64) + 1, starts, np.minimum(run[starts], window), window)
        order = np.argsort(keys, kind="stable")
        self.keys, self.starts = keys[order], starts[order]

    def find(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pattern and suffix start of every occurrence, by binary search."""
        low, high = np.searchsorted(self.keys, first, "left"), np.searchsorted(self.keys, last, "right")
        n = np.maximum(high - low, 0)
        pattern = np.repeat(np.arange(len(first)), n)
        return pattern, self.starts[np.arange(n.sum()) + np.repeat(low - (np.cumsum(n) - n), n)]


def longest_matches(row: np.ndarray, start: np.ndarray, item: np.ndarray, place: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join matches that continue each other, word by word, in the same row and item."""
    order = np.lexsort((start, place - start, item, row))
    row, start, item, place, length = (x[order] for x in (row, start, item, place, length))
    new = np.ones(len(row), bool)
    new[1:] = (np.diff(row) != 0) | (np.diff(item) != 0) | (np.diff(start) != 1) | (np.diff(place) != 1)
    firsts = np.flatnonzero(new)
    lasts = np.append(firsts[1:], len(row)) - 1 if len(row) else firsts
    return row[firsts], start[firsts], item[firsts], place[firsts], start[lasts] + length[lasts] - start[firsts]


_MATCH = pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("item_start", pa.int64()), ("n_words", pa.int64())])


def _search(batches: Iterator[pa.RecordBatch], items: Items, window: int, column: str) -> Iterator[pa.RecordBatch]:
    least = int(items.lengths.min(initial=window))
    for rows, data, offsets in tx.blocks(batches, column):
        hashed, bounds = _hashed_words(data, offsets)
        array = SuffixArray(hashed, bounds, items.vocabulary, least, window)
        pattern, start = array.find(items.first, items.last)
        row = np.searchsorted(bounds, start, "right") - 1
        row, start, item, place, length = longest_matches(row, start - bounds[row], items.item[pattern], items.place[pattern], items.lengths[pattern])
        earlier = rows.column("matches").to_pylist()
        matches = [list(found or []) for found in earlier]
        for k, *match in zip(row.tolist(), item.tolist(), start.tolist(), place.tolist(), length.tolist()):
            matches[k].append((items.ids[match[0]], *match[1:]))
        hits = []
        for found in matches:
            end = covered = 0
            for start_word, n in sorted((m["start"], m["n_words"]) if isinstance(m, dict) else (m[1], m[3]) for m in found):
                covered += max(start_word + n - max(end, start_word), 0)
                end = max(end, start_word + n)
            hits.append(covered)
        matches = [[tuple(m.values()) if isinstance(m, dict) else m for m in found] for found in matches]
        new = {"n_words": pa.array(np.diff(bounds)), "n_hit": pa.array(hits, pa.int64()), "matches": pa.array([[dict(zip(("item_id", "start", "item_start", "n_words"), m)) for m in found] for found in matches], pa.list_(_MATCH))}
        yield pa.RecordBatch.from_arrays([new.get(name, rows.column(name)) for name in rows.schema.names], names=rows.schema.names)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_column: str = "text", item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` and ``matches``.

    A match is a longest run of at least ``window`` equal words, or a whole
    shorter item: ``(item_id, start, item_start, n_words)``, in words from 0.
    ``n_hit`` counts the document's words inside matches. Only A to Z are
    put in lower case; digits, letters and all non-ASCII characters form words.
    Null or wordless texts and items match nothing; an item without id is not
    searched for. Existing columns of the three names are replaced.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("id"), F.col(item_text).alias("text")).where("id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = int(size // PART_BYTES) + 1
    found = docs.drop("n_words", "n_hit", "matches")
    found = found.withColumns({"n_words": F.lit(0).cast("long"), "n_hit": F.lit(0).cast("long"), "matches": F.array().cast("array<struct<item_id:string,start:bigint,item_start:bigint,n_words:bigint>>")})
    schema = T.StructType([T.StructField(field.name, field.dataType) for field in found.schema])
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toPandas()
        shared = docs.sparkSession.sparkContext.broadcast(cut_items(own["id"].tolist(), own["text"].tolist(), window))
        found = found.mapInArrow(lambda batches, shared=shared: _search(batches, shared.value, window, text_column), schema)
    return found
