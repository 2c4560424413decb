"""The most similar known text, by edit distance.

Comparing every text with every known one is avoided by an index of pieces: when a known
text is cut into ``d + 1`` pieces, ``d`` edits leave at least one of them whole, moved by at most ``d`` places.
So texts within ``d`` edits share a piece, and a join on pieces finds them all. The search starts with equal
texts and allows more edits for those still open. Pieces of very different texts are too short to
tell anything apart, so the few texts left over are compared with the whole list of their group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.session import checkpoint_dir

# The left-over texts of a group are dealt into this many blocks, each of which meets the group's list.
BLOCKS = 32


def _pieces(length: Column, edits: int) -> Column:
    """``number, start, size`` of the pieces that a known text of ``length`` is cut into."""
    cuts = [F.floor(length * i / (edits + 1)).cast("int") for i in range(edits + 2)]
    return F.array(
        *(
            F.struct(F.lit(i).alias("number"), cuts[i].alias("start"), (cuts[i + 1] - cuts[i]).alias("size"))
            for i in range(edits + 1)
        )
    )


def _known_pieces(known: DataFrame, edits: int) -> DataFrame:
    length = F.length("known")
    rows = known.select("group", "known", "weight", length.alias("length"), F.explode(_pieces(length, edits)).alias("p"))
    return rows.select("group", "known", "weight", "length", "p.number", F.expr("substring(known, p.start + 1, p.size)").alias("piece"))


def _possible_pieces(texts: DataFrame, edits: int) -> DataFrame:
    """Every piece a known text within ``edits`` of ``text`` could share with it."""
    length = F.length("text")
    lengths = F.sequence(F.greatest(length - edits, F.lit(1)), length + edits)
    rows = texts.select("group", "text", F.explode(lengths).alias("length"))
    rows = rows.select("*", F.explode(_pieces(F.col("length"), edits)).alias("p"))
    rows = rows.select("*", F.explode(F.sequence(F.col("p.start") - edits, F.col("p.start") + edits)).alias("at"))
    rows = rows.where((F.col("at") >= 0) & (F.col("at") + F.col("p.size") <= length))
    return rows.select("group", "text", "length", "p.number", F.expr("substring(text, at + 1, p.size)").alias("piece")).distinct()


def _best(pairs: DataFrame) -> DataFrame:
    pairs = pairs.withColumn("distance", F.levenshtein("text", "known"))
    first = F.min(F.struct("distance", (-F.col("weight")).alias("rank"), "known")).alias("first")
    return pairs.groupBy("group", "text").agg(first).select("group", "text", "first.known", "first.distance")


def most_similar(texts: DataFrame, known: DataFrame, steps: tuple[int, ...] = (0, 1, 3)) -> DataFrame:
    """The known text of the same group at the smallest edit distance: ``group, text, known, distance``.

    ``texts`` has distinct ``group, text`` rows, ``known`` distinct ``group, known`` rows with a ``weight``; none
    of these may be null or empty. The distance is the fewest characters inserted, deleted or
    replaced. Ties go to the larger weight, then to the first by code point. Texts whose group has no
    known text are left out. ``steps`` are the distances searched by index before the rest is compared in full.
    """
    checkpoint_dir(texts.sparkSession)
    left = texts.select("group", "text").join(known.select("group").distinct(), "group", "left_semi").checkpoint()
    found = None
    for edits in steps:
        pairs = _possible_pieces(left, edits).join(_known_pieces(known, edits), ["group", "length", "number", "piece"])
        pairs = pairs.select("group", "text", "known", "weight").distinct()
        # A text beyond the step may have a nearer one that shares no piece, so it stays open.
        near = _best(pairs).where(F.col("distance") <= edits).checkpoint()
        found = near if found is None else found.unionAll(near)
        left = left.join(near, ["group", "text"], "left_anti").checkpoint()
    block = F.pmod(F.xxhash64("text"), F.lit(BLOCKS)).cast("int")
    lists = known.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))))
    rest = _best(left.withColumn("block", block).join(lists, ["group", "block"]))
    return rest if found is None else found.unionAll(rest)
