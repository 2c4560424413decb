"""Passages of many words that an earlier document has too, by suffix trees split by prefix.

A tree of all suffixes of a corpus would not fit in memory, and does not have to:

1. Of all suffixes only those are kept that start at a mark. Every window of the
   wanted length holds a mark, at the start of its lowest group of words; equal
   windows have it at the same place.
2. The marked suffixes are split by their prefix, at first the group of words at the
   mark. A prefix that occurs once leads to no repeat, and its suffix is dropped. Suffixes
   that are equal as far as they matter count once, with their earliest document.
3. A task grows the trees of a few thousand suffixes at once, a word deeper in
   each round. A second tree, of the words before the marks, tells how far equal suffixes
   agree backwards. Windows are equal if they share a node in both.
4. A prefix with more suffixes than a task should hold is lengthened to the whole
   window. Its node then is a repeat as it stands, and Spark finds the earliest document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm import text as tx
from bazaar.llm.components import stored

#: Suffixes whose trees a task grows together, and the most that may share a short prefix.
SUFFIXES = 4096


def prefix_words(window: int) -> int:
    """Words of the shortest prefix: longer ones repeat less by chance, but need more marks."""
    return max(window // 3, 1)


class _Words:
    """Hashed words of a block of texts, and hashes of any run of them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.starts, self.ends, self.rows = tx.words(data, offsets)
        self.hashed = tx.Hashes(data)(self.starts, self.ends)
        self._runs = tx.SequenceHashes(self.hashed)

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._runs(starts, ends)

    def windows(self, width: int) -> np.ndarray:
        return self._runs.windows(width)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Lowest of every ``width`` values in a row, from the lowest of half as many."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[: len(values) - step], values[step:])
        done += step
    return values


def _marked(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The suffixes at marks, each with the windows that belong to it."""
    prefix = prefix_words(window)
    for rows, data, offsets in tx.blocks(batches):
        words = _Words(data, offsets)
        if len(words.hashed) < window:
            continue
        grams = words.windows(prefix)
        # The upper half orders the groups of words; the lower half is their place, so that the first of equals wins.
        keys = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        mark = (_lowest(keys, window - prefix + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        row = np.repeat(np.arange(rows.num_rows), np.diff(words.rows))[: len(mark)]
        starts = np.flatnonzero(np.arange(len(mark)) + window <= words.rows[1:][row])
        if not len(starts):
            continue
        mark, row = mark[starts], row[starts]
        firsts = np.flatnonzero(np.append(True, (mark[1:] != mark[:-1]) | (row[1:] != row[:-1])))
        first, last, mark, row = starts[firsts], starts[np.append(firsts[1:], len(starts)) - 1], mark[firsts], row[firsts]
        own = pa.array(row)
        yield pa.record_batch(
            {
                "number": rows.column("number").take(own),
                "text_hash": rows.column("text_hash").take(own),
                "prefix": grams[mark].view(np.int64),
                "around": tx.mix(words.runs(first, last + window) + (mark - first).astype(np.uint64)).view(np.int64),
                "start": first - words.rows[row],
                "before": (mark - first).astype(np.int32),
                "windows": (last - first + 1).astype(np.int32),
            }
        )


_MARKED = "number long, text_hash long, prefix long, around long, start long, before int, windows int"
_SUFFIX = "prefix long, around long, number long, before int, words array<long>"


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The words of the suffixes listed with each text; a row that repeats the one before adds nothing."""
    before = None
    for rows, data, offsets in tx.blocks(batches):
        document = np.stack([rows.column(name).to_numpy() for name in ("number", "text_hash")], axis=1)
        new = np.append(before is None or (document[0] != before).any(), (document[1:] != document[:-1]).any(axis=1))
        before = document[-1]
        if not new.all():
            rows = rows.filter(pa.array(new))
            data, offsets = tx.text_bytes(rows.column("text"))
        words = _Words(data, offsets)
        wanted = rows.column("suffixes")
        row = np.repeat(np.arange(rows.num_rows), wanted.value_lengths().to_numpy())
        wanted = pa.RecordBatch.from_struct_array(wanted.flatten())
        lengths = wanted.column("windows").to_numpy() + window - 1
        bounds = np.append(0, np.cumsum(lengths))
        at = np.arange(bounds[-1]) + np.repeat(words.rows[row] + wanted.column("start").to_numpy() - bounds[:-1], lengths)
        yield pa.record_batch(
            {
                "prefix": wanted.column("prefix"),
                "around": wanted.column("around"),
                "number": rows.column("number").take(pa.array(row)),
                "before": wanted.column("before"),
                "words": pa.ListArray.from_arrays(bounds.astype(np.int32), words.hashed[at].view(np.int64)),
            }
        )


def grow_tree(root: np.ndarray, words: np.ndarray) -> list[np.ndarray]:
    """Node of every string at each depth, from the node it starts in; ``words`` has a line for each string.

    Strings share a node as long as all their words so far are equal. Numbers of nodes
    count from 0 at each depth. A string alone in its node is a leaf and keeps a node
    of its own, so its further words are not looked at.
    """
    levels = [np.unique(root, return_inverse=True)[1]]
    for column in words.T:
        node, sizes = levels[-1], np.bincount(levels[-1])
        inner = np.flatnonzero(sizes[node] > 1)
        order = inner[np.lexsort((column[inner], node[inner]))]
        new = np.append(True, (node[order[1:]] != node[order[:-1]]) | (column[order[1:]] != column[order[:-1]]))[: len(order)]
        below = np.empty(len(node), np.int64)
        below[order] = np.cumsum(new) - 1
        leaves = np.flatnonzero(sizes[node] == 1)
        below[leaves] = np.count_nonzero(new) + np.arange(len(leaves))
        levels.append(below)
    return levels


def repeated_windows(prefix: np.ndarray, number: np.ndarray, before: np.ndarray, words: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix and window of every window that a smaller ``number`` has too.

    Suffix ``k`` has the words between two ``bounds``, the first ``before[k]`` of them before its mark.
    """
    reach = window - prefix_words(window)
    lengths, mark = np.diff(bounds), bounds[:-1] + before
    steps = np.arange(window)

    def lines(at: np.ndarray, inside: np.ndarray) -> np.ndarray:
        # Beyond a suffix's own words, every line has a word that no other has.
        return np.where(inside, words[np.clip(at, 0, len(words) - 1)], np.arange(len(at))[:, None])

    after = lines(mark[:, None] + steps, steps < (lengths - before)[:, None])
    ahead = lines(mark[:, None] - 1 - steps[:reach], steps[:reach] < before[:, None])
    after, ahead = grow_tree(prefix, after), grow_tree(prefix, ahead)
    suffixes, places = [], []
    for back in range(reach + 1):
        own = np.flatnonzero((before >= back) & (before - back + window <= lengths))
        if not len(own):
            continue
        node = after[window - back][own] * len(before) + ahead[back][own]
        order = np.argsort(node, kind="stable")
        firsts = np.flatnonzero(np.append(True, np.diff(node[order]) != 0))
        earliest = np.repeat(np.minimum.reduceat(number[own[order]], firsts), np.diff(np.append(firsts, len(order))))
        found = own[order[earliest < number[own[order]]]]
        suffixes.append(found)
        places.append(before[found] - back)
    return np.concatenate(suffixes), np.concatenate(places)


def _joined(suffix: np.ndarray, place: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of words that windows cover without a gap: suffix, start and end."""
    order = np.lexsort((place, suffix))
    suffix, place = suffix[order], place[order]
    new = np.append(True, (suffix[1:] != suffix[:-1]) | (np.diff(place) > window))[: len(order)]
    firsts = np.flatnonzero(new)
    lasts = np.append(firsts[1:], len(order))[: len(firsts)] - 1
    return suffix[firsts], place[firsts].astype(np.int64), place[lasts].astype(np.int64) + window


_FOUND = "prefix long, around long, number long, from long, to long"


def _grow(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Repeated ranges of suffixes that come sorted by prefix, a few thousand suffixes at a time."""

    def ranges(held: pa.Table) -> pa.RecordBatch:
        prefix, around, number, before = (held.column(name).to_numpy() for name in ("prefix", "around", "number", "before"))
        words = held.column("words").combine_chunks()
        bounds = np.append(0, np.cumsum(words.value_lengths().to_numpy()))
        suffix, start, end = _joined(*repeated_windows(prefix, number, before, words.flatten().to_numpy(), bounds, window), window)
        return pa.record_batch({"prefix": prefix[suffix], "around": around[suffix], "number": number[suffix], "from": start, "to": end})

    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        while held.num_rows > SUFFIXES:
            prefix = held.column("prefix").to_numpy()
            ends = np.flatnonzero(prefix[1:] != prefix[:-1]) + 1
            # Up to the last whole prefix that fits, or the first one if that is larger.
            fitting = ends[: max(np.searchsorted(ends, SUFFIXES, "right"), 1)]
            if not len(fitting):
                break
            yield ranges(held.slice(0, fitting[-1]))
            held = held.slice(fitting[-1])
    if held is not None and held.num_rows:
        yield ranges(held)


def _whole_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Every window of crowded suffixes as a prefix of its own."""
    for batch in batches:
        for rows in (batch.slice(k, SUFFIXES) for k in range(0, batch.num_rows, SUFFIXES)):
            words = rows.column("words")
            lengths = words.value_lengths().to_numpy()
            bounds = np.append(0, np.cumsum(lengths))
            n = lengths - window + 1
            suffix = np.repeat(np.arange(rows.num_rows), n)
            place = np.arange(len(suffix)) - np.repeat(np.cumsum(n) - n, n)
            start = bounds[suffix] + place
            hashed = tx.SequenceHashes(words.flatten().to_numpy().view(np.uint64))(start, start + window)
            own = pa.array(suffix)
            yield pa.record_batch({"prefix": rows.column("prefix").take(own), "around": rows.column("around").take(own), "number": rows.column("number").take(own), "from": place, "window": hashed.view(np.int64)})


def _split_crowded(suffixes: DataFrame, window: int) -> DataFrame:
    """Repeated ranges of suffixes whose short prefix has too many of them for one task."""
    windows = stored(suffixes.mapInArrow(partial(_whole_windows, window=window), "prefix long, around long, number long, from long, window long"))
    nodes = stored(windows.groupBy("window").agg(F.min("number").alias("first"), F.max("number").alias("last")).where("first < last").select("window", "first"))
    return windows.join(nodes, "window").where("number > first").select("prefix", "around", "number", "from", (F.col("from") + window).alias("to"))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
    for rows, data, offsets in tx.blocks(batches):
        starts, ends, bounds = tx.words(data, offsets)
        data = data.tobytes()
        removed, spans, kept = [], [], []
        for k, ranges in enumerate(rows.column("ranges").to_pylist()):
            own, at = [], bounds[k]
            for a, b in sorted((r["from"], r["to"]) for r in ranges or []):
                if own and a <= own[-1]["to"]:
                    own[-1]["to"] = max(own[-1]["to"], b)
                else:
                    own.append({"from": a, "to": b})
            words = []
            for a, b in [*((at + r["from"], at + r["to"]) for r in own), (bounds[k + 1], None)]:
                words += [data[i:j] for i, j in zip(starts[at:a].tolist(), ends[at:a].tolist())]
                at = b
            removed.append(sum(r["to"] - r["from"] for r in own))
            spans.append(own)
            kept.append(b" ".join(words))
        new = {"n_words": np.diff(bounds), "n_removed": pa.array(removed, pa.int64()), "spans": pa.array(spans, kind), "kept": pa.array(kept, pa.binary()).cast(pa.string())}
        yield pa.record_batch({"number": rows.column("number"), "has_id": rows.column("has_id"), **new})


def remove_repeated_passages(docs: DataFrame, window: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every text without the words in runs of ``window`` that a document with a smaller id has too.

    Returns ``id_column, n_words, n_removed, spans, kept``, one row per input row: the
    removed ranges of words, and the other words with a blank between them. Words
    are parted by ASCII white space and compared exactly. Ids are whole numbers.
    Passages are judged on the input, so the first document with a passage keeps it.
    Repeats within a document stay, as do those between rows of one id. Rows without id come
    after all others and lose nothing to each other. A null text has no words; other
    columns are ignored.
    """
    last = (1 << 63) - 1
    columns = [F.coalesce(F.col(id_column).cast("long"), F.lit(last)).alias("number"), F.col(id_column).isNotNull().alias("has_id")]
    texts = docs.select(*columns, F.coalesce(text_column, F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    document = ["number", "text_hash"]
    prefixes = texts.select(*document, "text").mapInArrow(partial(_marked, window=window), _MARKED).select("prefix")
    again = stored(prefixes.groupBy("prefix").agg(F.count("*").alias("n")).where("n > 1").select("prefix"))
    marked = stored(texts.select(*document, "text").mapInArrow(partial(_marked, window=window), _MARKED).join(again, "prefix"))

    # Suffixes that are equal with all their windows: the earliest document stands for them.
    alike = stored(marked.groupBy("prefix", "around").agg(F.min(F.struct("number", "text_hash", "start", "before", "windows")).alias("first")).select("prefix", "around", "first.*"))
    branches = stored(alike.groupBy("prefix").agg(F.count("*").alias("suffixes")).where("suffixes > 1"))

    def words_below(prefixes: DataFrame) -> DataFrame:
        wanted = alike.join(prefixes.select("prefix"), "prefix").groupBy(*document).agg(F.collect_list(F.struct("prefix", "around", "start", "before", "windows")).alias("suffixes"))
        # All columns of the texts, as in the last join: Spark then moves the texts once for both.
        return texts.join(wanted, document).mapInArrow(partial(_cut, window=window), _SUFFIX)

    # Dealt by a value of its own: Spark would take over the order of a join, which it may give up while it runs.
    sparse = words_below(branches.where(F.col("suffixes") <= SUFFIXES)).repartition(F.hash("prefix")).sortWithinPartitions("prefix")
    found = sparse.mapInArrow(partial(_grow, window=window), _FOUND)
    crowded = branches.where(F.col("suffixes") > SUFFIXES)
    if not crowded.isEmpty():
        found = found.unionAll(_split_crowded(words_below(crowded), window))

    # The earliest document loses what the trees found, all later ones the whole suffix.
    found = found.join(marked.select("prefix", "around", *document, "start"), ["prefix", "around", "number"])
    found = found.select(*document, (F.col("from") + F.col("start")).alias("from"), (F.col("to") + F.col("start")).alias("to"))
    later = marked.join(alike.select("prefix", "around", F.col("number").alias("earliest")), ["prefix", "around"]).where("number > earliest")
    found = found.unionAll(later.select(*document, "start", F.col("start") + F.col("windows") + F.lit(window - 1)))
    ranges = found.groupBy(*document).agg(F.collect_set(F.struct("from", "to")).alias("ranges"))
    removed = texts.join(ranges, document, "left").mapInArrow(_remove, "number long, has_id boolean, n_words long, n_removed long, spans array<struct<from:bigint,to:bigint>>, kept string")
    own_id = F.when(F.col("has_id"), F.col("number")).cast(docs.schema[id_column].dataType).alias(id_column)
    return removed.select(own_id, "n_words", "n_removed", "spans", "kept")
