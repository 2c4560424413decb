"""How far the word use of sources differs, by a cube of group and term blocks.

A group is one source in one language. Its counts of each term are copied to the
cells they take part in: a cell belongs to two blocks of groups and one block of
terms of a language, and adds up the divergence of all its pairs of groups over
its terms. Sums over the blocks of terms give the whole divergence. Cells hold a
bounded number of groups and terms, whatever the number of sources or words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm import text as tx
from bazaar.llm.components import stored

#: About how many groups and terms a block has.
GROUPS, TERMS = 32, 8192
#: Text whose words are counted together before Spark adds the counts up.
COUNTED_BYTES = 2 << 20
#: Shares of the words are counted in units of one to so many.
UNITS = 1_000_000_000

_SEPARATORS = np.ones(256, bool)
_SEPARATORS[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of every term of each group in a block of texts, and the texts that have it."""
    for rows, data, offsets in tx.blocks(batches, limit=COUNTED_BYTES):
        data = tx.lower(data)
        starts, ends, bounds = tx.words(data, offsets, _SEPARATORS)
        names = [rows.column(name).dictionary_encode() for name in ("lang", "source")]
        group = names[0].indices.to_numpy().astype(np.int64) * rows.num_rows + names[1].indices.to_numpy()
        row = np.repeat(np.arange(rows.num_rows), np.diff(bounds))
        order = np.lexsort((row, hashed := tx.Hashes(data)(starts, ends), group[row]))
        hashed, row = hashed[order], row[order]
        new = np.ones(len(order), bool)
        new[1:] = (hashed[1:] != hashed[:-1]) | (group[row[1:]] != group[row[:-1]])
        firsts = np.flatnonzero(new)
        docs = np.ones(len(order), np.int64)
        docs[1:] = new[1:] | (row[1:] != row[:-1])
        example, data = order[firsts], data.tobytes()
        yield pa.record_batch(
            {
                "lang": rows.column("lang").take(pa.array(row[firsts])),
                "source": rows.column("source").take(pa.array(row[firsts])),
                "term": pa.array([data[a:b] for a, b in zip(starts[example].tolist(), ends[example].tolist())], pa.binary()).cast(pa.string()),
                "count": np.diff(np.append(firsts, len(order))),
                "docs": np.add.reduceat(docs, firsts) if len(firsts) else firsts,
            }
        )


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in units, exact: 1 + floor(UNITS * (count + 1) / (total + terms))."""
    return F.call_function("div", (count + 1).cast("decimal(28,0)") * F.lit(UNITS).cast("decimal(10,0)"), (total + terms).cast("decimal(28,0)")) + 1


def _gap(p: Column, q: Column) -> Column:
    """Squared difference of two shares over the second, rounded down."""
    return F.call_function("div", (p - q) * (p - q), q)


def _cell(cell: pa.Table) -> pa.Table:
    """Divergence of every pair of groups over the terms of one cell."""
    marks = cell.filter(pc.is_null(cell.column("term")))
    counts = cell.filter(pc.is_valid(cell.column("term")))
    sources = marks.column("source").to_pylist()
    place = {source: k for k, source in enumerate(sources)}
    least, terms = marks.column("p").to_numpy(), marks.column("terms").to_numpy()
    codes = counts.column("term").combine_chunks().dictionary_encode()
    codes = codes.combine_chunks() if isinstance(codes, pa.ChunkedArray) else codes
    shares = np.repeat(least[:, None], len(codes.dictionary), axis=1)
    shares[[place[source] for source in counts.column("source").to_pylist()], codes.indices.to_numpy()] = counts.column("p").to_numpy()
    block = marks.column("group_block").to_numpy()
    first, second = (cell.column(name)[0].as_py() for name in ("block_a", "block_b"))
    found = []
    for a, source in enumerate(sources):
        others = np.flatnonzero(block == (second if block[a] == first else first))
        others = others[others != a]
        if not len(others):
            continue
        p, q = shares[a], shares[others]
        # Terms that neither group has all differ alike; the first block of terms counts them for all blocks.
        same = (least[a] - least[others]) ** 2 // least[others]
        value = ((p - q) ** 2 // q - same[:, None]).sum(axis=1) + same * terms[a]
        found += [(source, sources[b], v) for b, v in zip(others.tolist(), value.tolist())]
    source, item, value = zip(*found) if found else ((), (), ())
    lang = pa.array([cell.column("lang")[0].as_py()] * len(found), pa.string())
    return pa.table({"lang": lang, "source": pa.array(source, pa.string()), "item": pa.array(item, pa.string()), "value": pa.array(value, pa.int64())})


def source_divergence(docs: DataFrame, least_docs: int = 3, top_terms: int = 200, text_column: str = "text", lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source apart from its language.

    Part ``pair`` ranks the other sources of the language by divergence, part
    ``term`` the ``top_terms`` words that the source uses more than its language does.
    Words are runs of letters and non-ASCII characters, A to Z in lower case; a
    language keeps those in at least ``least_docs`` of its documents. Divergence is the sum
    of ``(p - q)**2 / q`` over smoothed shares ``p`` and ``q`` in whole units of 1e-9, each
    rounded down. Larger values come first, equal ones by name. Nulls are empty
    strings, repeated rows count again, other columns are ignored; a source without
    words still has its pairs.
    """
    rows = docs.select(*(F.coalesce(F.col(column).cast("string"), F.lit("")).alias(name) for name, column in (("lang", lang_column), ("source", source_column), ("text", text_column))))
    counts = rows.mapInArrow(_count, "lang string, source string, term string, count long, docs long")
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    kept = counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"), F.sum("docs").alias("lang_docs"), F.min("source").alias("first"))
    # Both sides of the join come from the same counts, which Spark makes once.
    counts = stored(counts.join(kept.where(F.col("lang_docs") >= least_docs), ["lang", "term"]))

    languages = counts.groupBy("lang").agg(F.count_if(F.col("source") == F.col("first")).alias("terms"), F.sum("count").alias("lang_total"))
    groups = rows.select("lang", "source").distinct().join(counts.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
    sizes = groups.groupBy("lang").agg(F.ceil(F.count("*") / GROUPS).alias("group_blocks"))
    groups = groups.join(languages, "lang", "left").join(sizes, "lang").na.fill(0, ["total", "terms", "lang_total"])
    groups = groups.withColumn("term_blocks", F.greatest(F.ceil(F.col("terms") / TERMS), F.lit(1)))
    groups = stored(groups.withColumn("group_block", F.pmod(F.xxhash64("source"), "group_blocks")))

    counts = counts.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("count"), F.col("total"), F.col("terms")))
    # Every group marks all blocks of terms, so that cells know the groups that have none of their terms.
    marks = groups.withColumn("term_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("term_blocks") - 1)))
    # A language without terms has no shares; its groups do not differ.
    marks = marks.withColumn("p", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(1))
    marks = marks.withColumns({"terms": F.when(F.col("term_block") == 0, F.col("terms")).otherwise(0), "term": F.lit(None).cast("string")})
    slices = ["lang", "source", "group_block", "group_blocks", "term_block", "term", "p", "terms"]
    slices = marks.select(slices).unionByName(counts.withColumn("term_block", F.pmod(F.xxhash64("term"), "term_blocks")).select(slices))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("group_blocks") - 1))
    cells = slices.withColumn("other", other).withColumns({"block_a": F.least("group_block", "other"), "block_b": F.greatest("group_block", "other")})
    cells = cells.select("lang", "block_a", "block_b", "term_block", "source", "group_block", "term", "p", "terms")
    partial = cells.groupBy("lang", "block_a", "block_b", "term_block").applyInArrow(_cell, "lang string, source string, item string, value long")
    pairs = partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    in_language = _share(F.col("lang_count"), F.col("lang_total"), F.col("terms"))
    terms = counts.withColumn("q", in_language).where("p > q").select("lang", "source", F.col("term").alias("item"), _gap(F.col("p"), F.col("q")).alias("value"))
    by_value = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")

    def ranked(part: DataFrame) -> DataFrame:
        return part.withColumn("rank", F.row_number().over(by_value))

    found = ranked(pairs.withColumn("part", F.lit("pair"))).unionByName(ranked(terms.withColumn("part", F.lit("term"))).where(F.col("rank") <= top_terms))
    return found.select("lang", "source", "part", "item", "value", "rank")
