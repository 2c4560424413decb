"""Long byte strings that occur more than once, by a collection Burrows-Wheeler transform.

Repeats are found in three steps:

1. Every text has content-defined anchors: strings of two thirds of the wanted
   length whose hash is the smallest in some window of the full length. Equal
   windows have the same anchor at the same place, so only the windows of
   anchors that occur more than once can be repeats.
2. Equal surroundings are merged. Where they are the only ones of their anchor,
   they are repeats as a whole.
3. For the rest, a task builds the Burrows-Wheeler transform of many surroundings
   at once, column by column: each round inserts one symbol of every string
   and updates the common prefixes of neighbouring suffixes. Suffixes that share
   the full length with a neighbour are repeats. The anchor itself, equal in all
   its strings, is shortened to a few symbols.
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

#: Strings that one transform holds, unless one anchor has more.
STRINGS = 1024
#: The windows of an anchor with more strings are grouped by their hashes across tasks: no task holds all its strings.
MOST_STRINGS = 4096


def anchor_bytes(length: int) -> int:
    """Longer anchors leave shorter surroundings to compare, but there are more of them."""
    return max(2 * length // 3, 1)


class CollectionTransform:
    """Burrows-Wheeler transform and common prefixes of strings, grown by one column a round.

    In the order of the suffixes, ``symbols`` holds the symbol before each suffix
    (0 where there is none), ``common`` the length of the prefix it shares with the suffix
    before it, and ``string`` and ``start`` where it stands.
    """

    def __init__(self, strings: list[np.ndarray]) -> None:
        n = self._strings = len(strings)
        lengths = np.array([len(string) for string in strings], np.int64)
        backwards = np.zeros((lengths.max(initial=0), n), np.uint8)
        for k, string in enumerate(strings):
            # UTF-8 has no byte above 0xF4, so 0 can be kept for "none".
            backwards[: len(string), k] = string[::-1] + 1
        # The empty suffixes stay in front, in the order of their strings.
        self.symbols = np.zeros(n, np.uint8)
        self.common = np.zeros(n, np.int16)
        places, growing = np.arange(n), np.arange(n)
        for column, symbols in enumerate(backwards):
            still = lengths[growing] > column
            growing, places = growing[still], places[still]
            places = self._insert(places, symbols[growing])
        self._locate(lengths)

    def _ranks(self, order: np.ndarray) -> np.ndarray:
        """Where the suffix longer by one symbol stands, for each suffix that has one."""
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order), dtype=np.int32)
        return rank

    def _insert(self, places: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Put ``symbols`` before the suffixes at ``places``; where the longer suffixes come to stand."""
        self.symbols[places] = symbols
        # Suffixes with the same first symbol are in the order of their rests.
        order = np.argsort(self.symbols, kind="stable")
        at = self._ranks(order)[places].astype(np.int64)
        before = order[at - 1]
        after = order[np.minimum(at + 1, len(order) - 1)]
        follows = (at > 0) & (self.symbols[before] == symbols)
        leads = (at + 1 < len(order)) & (self.symbols[after] == symbols)
        common = np.zeros(len(at), np.int16)
        common[follows] = 1 + self._lowest(before[follows], places[follows])
        next_common = 1 + self._lowest(places[leads], after[leads])
        now = at - (len(order) - np.count_nonzero(self.symbols)) + self._strings
        size = len(self.symbols) + len(now)
        old = np.ones(size, bool)
        old[now] = False
        grown, shared = np.zeros(size, np.uint8), np.empty(size, np.int16)
        grown[old], shared[old] = self.symbols, self.common
        shared[now] = common
        shared[now[leads] + 1] = next_common
        self.symbols, self.common = grown, shared
        return now

    def _locate(self, lengths: np.ndarray) -> None:
        order = np.argsort(self.symbols, kind="stable")
        longer = self._ranks(order) - (len(order) - np.count_nonzero(self.symbols)) + self._strings
        self.string, self.start = np.empty(len(order), np.int32), np.empty(len(order), np.int32)
        strings, places = np.arange(len(lengths)), np.arange(len(lengths))
        for column in range(lengths.max(initial=0) + 1):
            self.string[places], self.start[places] = strings, lengths[strings] - column
            still = lengths[strings] > column
            strings, places = strings[still], longer[places[still]]

    def _lowest(self, after: np.ndarray, to: np.ndarray) -> np.ndarray:
        """Smallest common prefix behind each place ``after`` up to ``to``: what the suffixes there share."""
        if not len(to):
            return np.zeros(0, np.int16)
        # Ranges from the back to the front: what lies between two ranges is not looked at.
        sequence = np.argsort(-after, kind="stable")
        bounds = np.stack([after[sequence] + 1, to[sequence] + 1], axis=1).ravel()
        found = np.empty(len(to), np.int16)
        found[sequence] = np.minimum.reduceat(np.append(self.common, np.int16(0)), bounds)[::2]
        return found


def repeated_starts(strings: list[np.ndarray], places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """String and start of every window of ``length`` bytes that occurs at two places.

    ``places`` tells where each string starts, as a number that equal places share.
    """
    transform = CollectionTransform(strings)
    string, start = transform.string, transform.start
    firsts = np.flatnonzero(transform.common < length)
    where = tx.mix(places[string] + start.astype(np.uint64))
    apart = np.minimum.reduceat(where, firsts) != np.maximum.reduceat(where, firsts)
    found = np.repeat(apart, np.diff(np.append(firsts, len(where))))
    return string[found], start[found]


def _window_hashes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Every window of ``length`` bytes: its start from the anchor, its hash and its place in the texts."""
    for rows, data, offsets in tx.blocks(batches, "string", 1 << 18):
        sizes = np.diff(offsets) - length + 1
        string = np.repeat(np.arange(rows.num_rows), sizes)
        start = np.arange(len(string)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        begin = offsets[string] + start
        texts, starts, anchored = (rows.column(name).to_numpy() for name in ("text_hash", "start", "offset"))
        places = tx.mix(tx.mix(texts.view(np.uint64))[string] + (starts[string] + start).astype(np.uint64))
        yield pa.record_batch(
            {
                "anchor": rows.column("anchor").take(pa.array(string)),
                "around": rows.column("around").take(pa.array(string)),
                "from": start,
                "apart": start - anchored[string],
                "window": tx.Hashes(data)(begin, begin + length).view(np.int64),
                "place": places.view(np.int64),
            }
        )


def _resolve_crowded(strings: DataFrame, length: int) -> DataFrame:
    """Repeated ranges of strings whose anchors have very many: equal windows start equally far from the anchor."""
    windows = strings.mapInArrow(partial(_window_hashes, length=length), "anchor long, around long, from long, apart long, window long, place long")
    keys = ["anchor", "apart", "window"]
    repeated = windows.groupBy(*keys).agg((F.min("place") != F.max("place")).alias("repeated")).where("repeated").select(*keys)
    span = F.struct("from", (F.col("from") + length).alias("to"))
    return windows.join(repeated, keys).groupBy("anchor", "around").agg(F.collect_list(span).alias("ranges"))


def _lowest_of(values: np.ndarray, width: int) -> np.ndarray:
    """Lowest of every ``width`` values in a row."""
    padded = np.full(-(-len(values) // width) * width, (1 << 64) - 1, np.uint64)
    padded[: len(values)] = values
    parts = padded.reshape(-1, width)
    forward = np.minimum.accumulate(parts, axis=1).ravel()
    backward = np.minimum.accumulate(parts[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(backward[:n], forward[width - 1 : width - 1 + n])


def _anchors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Anchors with their surroundings: the windows of ``length`` bytes whose first lowest gram they are."""
    gram = anchor_bytes(length)
    span = length - gram + 1
    for rows, data, offsets in tx.blocks(batches):
        if len(data) < length:
            continue
        hashes = tx.Hashes(data)
        hashed = hashes.windows(gram)
        lowest = _lowest_of(hashed, span)
        row_of = np.repeat(np.arange(rows.num_rows, dtype=np.int32), np.diff(offsets))[: len(lowest)]
        # Runs of windows inside one text with the same lowest gram.
        inside = np.arange(len(lowest)) + length <= offsets[1:][row_of]
        new = inside.copy()
        new[1:] &= (lowest[1:] != lowest[:-1]) | (row_of[1:] != row_of[:-1]) | ~inside[:-1]
        last = inside.copy()
        last[:-1] &= new[1:] | ~inside[1:]
        first, last = np.flatnonzero(new), np.flatnonzero(last)
        if not len(first):
            continue
        # A run may hold its lowest gram more than once: each window goes to the first one in it.
        values, number = np.unique(lowest[first], return_inverse=True)
        edge = np.full(span - 1, (1 << 64) - 1, np.uint64)
        chosen = np.flatnonzero(hashed == ~_lowest_of(np.concatenate([edge, ~lowest, edge]), span))
        place = np.searchsorted(values, hashed[chosen])
        known = values[np.minimum(place, len(values) - 1)] == hashed[chosen]
        wide = np.int64(len(data) + 1)
        keys = np.sort(place[known] * wide + chosen[known])
        low = np.searchsorted(keys, number * wide + first)
        n = np.searchsorted(keys, number * wide + last + span) - low
        run = np.repeat(np.arange(len(first)), n)
        each = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
        at = keys[low[run] + each] % wide
        start = np.where(each == 0, first[run], np.append(0, at[:-1]) + 1)
        end = np.minimum(at, last[run]) + length
        some = end - start >= length
        at, start, end = at[some], start[some], end[some]
        row = row_of[start]
        around = tx.mix(hashes(start, end) + (at - start).astype(np.uint64))
        yield pa.record_batch(
            {
                "anchor": hashed[at].view(np.int64),
                "around": around.view(np.int64),
                "text_hash": rows.column("text_hash").take(pa.array(row)),
                "start": start - offsets[row],
                "offset": (at - start).astype(np.int32),
                "size": (end - start).astype(np.int32),
            }
        )


_PIECES = "anchor long, around long, text_hash long, start long, offset int, size int"


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in tx.blocks(batches):
        data = data.tobytes()
        for k, pieces in enumerate(rows.column("pieces").to_pylist()):
            strings = [data[offsets[k] + p["start"] : offsets[k] + p["start"] + p["size"]] for p in pieces]
            columns = {name: [p[name] for p in pieces] for name in ("anchor", "around", "start", "offset")}
            yield pa.record_batch(
                {
                    "anchor": pa.array(columns["anchor"], pa.int64()),
                    "around": pa.array(columns["around"], pa.int64()),
                    "text_hash": pa.array([rows.column("text_hash")[k].as_py()] * len(pieces), pa.int64()),
                    "start": pa.array(columns["start"], pa.int64()),
                    "offset": pa.array(columns["offset"], pa.int32()),
                    "string": pa.array(strings, pa.binary()),
                }
            )


_NAME = b"\xfe"


def _joined(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Ranges covered by windows of ``length`` from the sorted ``starts``."""
    firsts = np.flatnonzero(np.append(True, np.diff(starts) > length))
    lasts = np.append(firsts[1:], len(starts)) - 1
    return list(zip(starts[firsts].tolist(), (starts[lasts] + length).tolist()))


def _resolve(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated ranges of strings that come sorted by anchor."""

    cut = anchor_bytes(length) - len(_NAME) - 5

    def shortened(row: dict) -> np.ndarray:
        """The string with a name of the anchor in its place: a byte that no text has, then five digits."""
        string, number = row["string"], row["anchor"] % 245**5
        name = bytes(number // 245**k % 245 for k in range(5))
        return np.frombuffer(string[: row["offset"]] + _NAME + name + string[row["offset"] + anchor_bytes(length) :], np.uint8)

    def ranges(rows: list[dict]) -> pa.RecordBatch:
        texts = np.array([row["text_hash"] for row in rows], np.int64).view(np.uint64)
        places = tx.mix(texts) + np.array([row["start"] for row in rows], np.uint64)
        offsets = np.array([row["offset"] for row in rows])
        string, start = repeated_starts([shortened(row) for row in rows], places, length - cut)
        # Only windows around the anchor were shortened.
        string, start = string[start <= offsets[string]], start[start <= offsets[string]]
        order = np.lexsort((start, string))
        string, start = string[order], start[order]
        firsts = np.flatnonzero(np.append(True, np.diff(string) != 0)) if len(string) else []
        found = [(rows[string[a]], _joined(start[a:b], length)) for a, b in zip(firsts, [*firsts[1:], len(string)])]
        return pa.record_batch(
            {
                "anchor": pa.array([row["anchor"] for row, _ in found], pa.int64()),
                "around": pa.array([row["around"] for row, _ in found], pa.int64()),
                "ranges": pa.array([[{"from": a, "to": b} for a, b in own] for _, own in found], pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))),
            }
        )

    held: list[dict] = []
    group: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if group and row["anchor"] != group[0]["anchor"]:
                if len(held) + len(group) > STRINGS and held:
                    yield ranges(held)
                    held = []
                held, group = held + group, []
            group.append(row)
    if held and len(held) + len(group) > STRINGS:
        yield ranges(held)
        held = []
    if held or group:
        yield ranges(held + group)


def _remove(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in tx.blocks(batches, column):
        data = data.tobytes()
        results = []
        for k, found in enumerate(rows.column("ranges").to_pylist()):
            text, spans, end = data[offsets[k] : offsets[k + 1]], [], -1
            for a, b in sorted((r["from"], r["to"]) for r in found or []):
                if a > end:
                    spans.append([a, b])
                else:
                    spans[-1][1] = max(spans[-1][1], b)
                end = spans[-1][1]
            kept = b"".join(text[a:b] for a, b in zip([0, *(b for _, b in spans)], [*(a for a, _ in spans), len(text)]))
            results.append((len(text), len(text) - len(kept), spans, kept))
        new = {
            "n_bytes": pa.array([r[0] for r in results], pa.int64()),
            "n_removed": pa.array([r[1] for r in results], pa.int64()),
            "spans": pa.array([[{"from": a, "to": b} for a, b in r[2]] for r in results], pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))),
            "kept": pa.array([r[3] for r in results], pa.binary()),
        }
        names = [name for name in rows.schema.names if name not in ("ranges", column)]
        yield pa.RecordBatch.from_arrays([*(rows.column(name) for name in names), *new.values()], names=[*names, *new])


_RANGES = "array<struct<from:bigint,to:bigint>>"


def remove_repeats(docs: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every text without the bytes inside any string of ``length`` bytes that also starts elsewhere.

    Returns ``id_column, n_bytes, n_removed, spans, kept``: one row per input row, with
    the removed ranges and the remaining bytes, which may begin or end inside a
    character. Repeats count within a text and between texts, never across the end
    of a text, and are judged on the input. A null text is an empty one; rows with equal
    ids or texts are places of their own. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column), F.coalesce(text_column, F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    pieces = texts.select("text", "text_hash").where(F.octet_length("text") >= length).mapInArrow(partial(_anchors, length=length), _PIECES)
    repeated = pieces.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    columns = ["anchor", "around", "text_hash", "start", "offset", "size"]
    pieces = stored(pieces.join(repeated, "anchor").groupBy(*columns).agg(F.count("*").alias("times")))
    kinds = pieces.groupBy("anchor").agg((F.min("around") != F.max("around")).alias("differs"))
    pieces = pieces.join(kinds, "anchor")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("from"), F.col("size").cast("long").alias("to")))

    mixed = pieces.where("differs")
    kinds = mixed.groupBy("anchor", "around").agg(F.sum("times").alias("times"), F.min(F.struct("text_hash", "start", "offset", "size")).alias("first"))
    kinds = stored(kinds.select("anchor", "around", "times", "first.*"))
    wanted = kinds.groupBy("text_hash").agg(F.collect_list(F.struct("anchor", "around", "start", "offset", "size")).alias("pieces"))
    strings = texts.select("text_hash", "text").join(wanted, "text_hash").mapInArrow(_cut, "anchor long, around long, text_hash long, start long, offset int, string binary")
    strings = strings.dropDuplicates(["anchor", "around"])
    tasks = max(int(kinds.count() // STRINGS) + 1, docs.sparkSession.sparkContext.defaultParallelism)
    crowded = stored(kinds.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > MOST_STRINGS).select("anchor"))
    many = None if crowded.isEmpty() else _resolve_crowded(strings.join(crowded, "anchor", "left_semi"), length)
    if many is not None:
        strings = strings.join(crowded, "anchor", "left_anti")
    # Dealt by a value of its own: Spark would take over the order of a join, which it may give up while it runs.
    resolved = strings.repartition(tasks, F.hash("anchor")).sortWithinPartitions("anchor", "around").mapInArrow(partial(_resolve, length=length), f"anchor long, around long, ranges {_RANGES}")
    resolved = resolved if many is None else resolved.unionAll(many)
    partly = mixed.join(kinds.where("times = 1").join(resolved, ["anchor", "around"]).select("anchor", "around", "ranges"), ["anchor", "around"])
    fully = pieces.join(kinds.where("times > 1").select("anchor", "around"), ["anchor", "around"], "left_semi").withColumn("ranges", whole)
    alike = pieces.where("not differs").withColumn("ranges", whole)

    found = alike.select("text_hash", "start", "ranges").unionAll(fully.select("text_hash", "start", "ranges")).unionAll(partly.select("text_hash", "start", "ranges"))
    placed = F.transform("ranges", lambda r: F.struct((r["from"] + F.col("start")).alias("from"), (r["to"] + F.col("start")).alias("to")))
    spans = found.select("text_hash", placed.alias("ranges")).groupBy("text_hash").agg(F.flatten(F.collect_list("ranges")).alias("ranges"))
    id_type = dict(docs.dtypes)[id_column]
    joined = texts.join(spans, "text_hash", "left").select(id_column, "text", "ranges")
    return joined.mapInArrow(partial(_remove, column="text"), f"`{id_column}` {id_type}, n_bytes long, n_removed long, spans {_RANGES}, kept binary")
