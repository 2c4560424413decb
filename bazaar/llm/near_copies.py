"""Near-duplicate documents by min-max hashing.

Each document is the set of its distinct word shingles. For every hash
function the smallest and the largest value over the set are both kept, so 64
functions give a signature of 128 values; 32 bands of four values bring similar
documents together. A pair at the similarity threshold of 0.8 misses all
bands with a probability below 1e-7. Every link is confirmed on the full sets.

Documents with equal sets are merged first. Within a bucket, all members are
compared with its smallest member. Buckets whose members still fall into several
components are cut into cells of bounded size: each pair of members meets in one
cell, which compares signatures, confirms likely pairs on their full sets and
returns only the links that join components. Rows thus grow with the members of a
bucket, not with their pairs, and no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm import text as tx
from bazaar.llm.components import connected_components, stored

FUNCTIONS = 64
BAND = 4
#: Documents and shingles that one half of a cell holds, about.
CELL_ROWS = 1024
CELL_SHINGLES = 1 << 20
_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 1 << 63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS = _random.integers(1, 1 << 63, FUNCTIONS, dtype=np.uint64)
_PLACES = _random.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every row, and the n + 1 offsets of the rows."""
    data = tx.lower(data)
    starts, ends, rows = tx.words(data, offsets)
    hashed = tx.Hashes(data)(starts, ends)
    n = np.diff(rows)
    total = len(hashed)
    sums = hashed * _PLACES[0]
    for k in range(1, width):
        sums[: max(total - k, 0)] += hashed[k:] * _PLACES[k]
    full = np.arange(total) + width <= np.repeat(rows[1:], n)
    short = np.flatnonzero((n > 0) & (n < width))
    for row in short:
        own = hashed[rows[row] : rows[row + 1]]
        sums[rows[row]] = (own * _PLACES[: len(own)]).sum(dtype=np.uint64)
    full[rows[short]] = True
    values = tx.mix(sums[full])
    counts = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[a:b].sort()
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    new[bounds[:-1][counts > 0]] = True
    return values[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def _profiles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in tx.blocks(batches):
        values, bounds = shingle_sets(data, offsets, width)
        n = np.diff(bounds)
        some = np.flatnonzero(n)
        lows = np.zeros((len(n), FUNCTIONS), np.uint64)
        highs = np.zeros((len(n), FUNCTIONS), np.uint64)
        sums = np.zeros((2, len(n)), np.uint64)
        if len(some):
            at = bounds[some]
            for k in range(FUNCTIONS):
                hashed = (values ^ _MASKS[k]) * _FACTORS[k]
                lows[some, k] = np.minimum.reduceat(hashed, at)
                highs[some, k] = np.maximum.reduceat(hashed, at)
            sums[0, some] = np.add.reduceat(values, at)
            sums[1, some] = np.add.reduceat(tx.mix(values), at)
        both = np.concatenate([lows, highs], axis=1)
        bands = both.reshape(len(n), -1, BAND)
        keys = tx.mix((bands * _PLACES[:BAND]).sum(axis=2, dtype=np.uint64) + np.arange(bands.shape[1], dtype=np.uint64))
        signature = np.ascontiguousarray((both >> np.uint64(40)).astype(np.uint16))
        yield pa.record_batch(
            {
                "id": rows.column("id"),
                "n_shingles": n.astype(np.int64),
                "set_a": sums[0].view(np.int64),
                "set_b": sums[1].view(np.int64),
                "bands": pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), keys.view(np.int64).ravel()),
                "signature": pa.array([row.tobytes() for row in signature], pa.binary()),
            }
        )


def _full_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in tx.blocks(batches):
        values, bounds = shingle_sets(data, offsets, width)
        shingles = pa.ListArray.from_arrays(bounds.astype(np.int32), values.view(np.int64))
        yield pa.record_batch({"id": rows.column("id"), "shingles": shingles})


def _likely(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures agree in a share of values that is not far below the threshold."""
    for pairs in batches:
        left, right = (np.frombuffer(b"".join(pairs.column(c).to_pylist()), np.uint16).reshape(pairs.num_rows, -1) for c in ("sig_a", "sig_b"))
        yield pairs.select(["a", "b"]).filter(pa.array((left == right).mean(axis=1) >= least))


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Component of every document under "shingle sets share at least ``percent`` % of their union".

    Returns ``id_column, n_shingles, component_id, kept``: one row per input
    row. ``component_id`` is the smallest id reachable over links, ``kept``
    marks the document of that id. A null or wordless text has an empty set and
    is linked with nothing; a text of fewer words than a shingle is one shingle.
    Rows that share an id are one document; a row without id is kept, with a
    null component. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    profiles = stored(
        texts.mapInArrow(
            partial(_profiles, width=shingle_words),
            "id long, n_shingles long, set_a long, set_b long, bands array<long>, signature binary",
        )
    )
    filled = profiles.where("n_shingles > 0 and id is not null")
    groups = filled.groupBy("set_a", "set_b").agg(F.min("id").alias("rep"))
    copies = filled.join(groups, ["set_a", "set_b"]).where("id <> rep").select(F.col("id").alias("a"), F.col("rep").alias("b"))
    distinct = filled.join(groups.withColumnRenamed("rep", "id"), ["set_a", "set_b", "id"])
    links = _links(texts, distinct.select("id", "n_shingles", "bands", "signature"), shingle_words, percent)
    components = connected_components(links.unionAll(copies)).withColumnRenamed("node", "id")
    component = F.coalesce("component", "id")
    return profiles.join(components, "id", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def _links(texts: DataFrame, sets: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Confirmed links ``(a, b)`` that connect the same documents as all links together."""
    signatures = sets.select("id", "signature")
    members = sets.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("id").alias("pivot")).where("n > 1")
    members = stored(members.join(buckets, "bucket"))
    # Whole sets of all documents that share a bucket, taken from the texts once.
    met = members.select("id").distinct()
    full = stored(texts.join(met, "id", "left_semi").mapInArrow(partial(_full_sets, width=shingle_words), "id long, shingles array<long>"))
    pairs = members.where("id <> pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b"))
    links = stored(_confirmed(pairs, signatures, full, percent))
    component = connected_components(links).withColumnRenamed("node", "id")
    rest = members.where("n > 2 and id <> pivot").join(component, "id", "left")
    rest = rest.select("bucket", "id", "n_shingles", F.coalesce("component", "id").alias("component"))

    def linked(cell: pa.Table) -> pa.Table:
        return _cell_links(cell, percent)

    cells = _cells(rest).join(signatures, "id").join(full, "id").groupBy("bucket", "low", "high")
    return links.unionAll(stored(cells.applyInArrow(linked, "a long, b long")))


def _cells(members: DataFrame) -> DataFrame:
    """Members of buckets with several components, once for every cell ``(bucket, low, high)`` they belong to.

    A bucket is dealt into parts of bounded size; a cell holds one part, or two
    parts whose members are compared across.
    """
    parts = F.ceil(F.greatest(F.count("*") / CELL_ROWS, F.sum("n_shingles") / CELL_SHINGLES)).cast("int")
    several = members.groupBy("bucket").agg(parts.alias("parts"), (F.min("component") < F.max("component")).alias("several")).where("several")
    dealt = members.join(several.drop("several"), "bucket").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return met.select("bucket", "id", "component", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))


def _cell_links(cell: pa.Table, percent: int) -> pa.Table:
    """Links between different components of one cell, enough to join all that are linked in it."""
    ids, parts, components = (cell.column(c).to_numpy() for c in ("id", "part", "component"))
    across = cell.column("low")[0] != cell.column("high")[0]
    signatures = np.frombuffer(b"".join(cell.column("signature").to_pylist()), np.uint16).reshape(len(ids), -1)
    values = pc.list_flatten(cell.column("shingles")).to_numpy().view(np.uint64)
    sizes = pc.list_value_length(cell.column("shingles")).to_numpy().astype(np.int64)
    firsts = np.cumsum(sizes) - sizes
    components = components.copy()
    links = []
    for k in range(len(ids) - 1):
        others = np.flatnonzero(components[k + 1 :] != components[k]) + k + 1
        if across:
            others = others[parts[others] != parts[k]]
        others = others[100 * np.minimum(sizes[others], sizes[k]) >= percent * np.maximum(sizes[others], sizes[k])]
        others = others[(signatures[others] == signatures[k]).mean(axis=1) >= _least_agreement(percent)]
        if not len(others):
            continue
        own, n = values[firsts[k] : firsts[k] + sizes[k]], sizes[others]
        starts = np.cumsum(n) - n
        theirs = values[np.arange(n.sum()) + np.repeat(firsts[others] - starts, n)]
        found = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
        shared = np.add.reduceat(found, starts, dtype=np.int64)
        for other in others[100 * shared >= percent * (sizes[k] + n - shared)]:
            if components[other] != components[k]:
                links.append((ids[k], ids[other]))
                components[components == components[other]] = components[k]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _least_agreement(percent: int) -> float:
    """Share of equal signature values six standard deviations below the threshold."""
    share = percent / 100
    return share - 6 * (share * (1 - share) / (2 * FUNCTIONS)) ** 0.5


def _confirmed(pairs: DataFrame, signatures: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    left, right = (signatures.select(F.col("id").alias(c), F.col("signature").alias(f"sig_{c}")) for c in "ab")
    likely = stored(pairs.distinct().join(left, "a").join(right, "b").mapInArrow(partial(_likely, least=_least_agreement(percent)), "a long, b long"))
    left, right = (full.select(F.col("id").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - shared
    return likely.join(left, "a").join(right, "b").where(100 * shared >= percent * union).select("a", "b").distinct()
