"""Mix sources to target weights: whole copies of documents by pivotal rounding.

Every source gets a target number of words. A document's expected number of
copies is its source's target divided by the source's size; the whole part
is certain, the fraction is a probability. Fractions are rounded in pairs: words
move at random from one document to the other until one of the two is decided,
which leaves the expected copies of both and the words of the pair as they were.
Small blocks of documents are rounded side by side, and what stays undecided in
each block (one document) meets others in the next round. The one document of a
source that is left at the end goes to the nearer whole number. Draws come from hashes: reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.components import stored

#: Documents that one block rounds, about.
BLOCK = 64


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``(source, source_size, rows, target)`` from ``(source, source_size, rows)``.

    Weights go round the sources in order, null last. No target exceeds
    ``most`` times its source's size; the excess is shared out by weight again.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place - 1) % len(weights) + 1).cast("double"))
    weighted = weighted.withColumn("cap", most * F.col("source_size"))
    # Sources reach their caps in the order of cap per weight; the level is
    # what a unit of weight gets once all sources before are at their caps.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    words = share * F.sum("source_size").over(Window.partitionBy())
    level = weighted.withColumn("level", (words - full) / rest)
    reached = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(Window.partitionBy())
    target = F.least(F.col("cap"), F.coalesce(F.col("reached.level") * F.col("weight"), F.col("cap")))
    return level.withColumn("reached", reached).select("source", "source_size", "rows", target.alias("target"))


def _draw(*keys: Column) -> Column:
    """A number from 0 to 1 that depends on the keys alone."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def _merge(state: Column, other: Column) -> Column:
    """Move words between the undecided document and the next until one is decided."""
    own = state["open"]
    room, next_room = own["words"] * (1 - own["p"]), other["words"] * (1 - other["p"])
    held, next_held = own["words"] * own["p"], other["words"] * other["p"]
    up, down = F.least(room, next_held), F.least(held, next_room)
    rises = _draw(own["unit"], other["unit"], F.lit(1)) * (up + down) < down
    own_decided = F.when(rises, room <= next_held).otherwise(held <= next_room)
    next_p = F.when(rises, other["p"] - room / other["words"]).otherwise(other["p"] + held / other["words"])
    own_p = F.when(rises, own["p"] + next_held / own["words"]).otherwise(own["p"] - next_room / own["words"])
    decided = F.struct(
        F.when(own_decided, own["unit"]).otherwise(other["unit"]).alias("unit"),
        F.when(own_decided, own["words"]).otherwise(other["words"]).alias("words"),
        # The one that gives ends at 0, the one that takes at 1.
        F.when(own_decided == rises, 1.0).otherwise(0.0).alias("p"),
    )
    left = F.struct(
        F.when(own_decided, other["unit"]).otherwise(own["unit"]).alias("unit"),
        F.when(own_decided, other["words"]).otherwise(own["words"]).alias("words"),
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.when(own_decided, next_p).otherwise(own_p))).alias("p"),
    )
    return F.struct(left.alias("open"), F.concat(state["done"], F.array(decided)).alias("done"))


def _round(units: DataFrame, most_rows: int) -> DataFrame:
    """``(unit, extra)``: 0 or 1 for each of ``units(source, rows, unit, words, p)``."""
    decided = None
    reach = 1
    while True:
        reach *= BLOCK
        blocks = F.ceil(F.col("rows") / reach)
        items = F.struct("words", "unit", "p")
        block = units.groupBy("source", "rows", F.pmod(F.xxhash64("unit", F.lit(reach)), blocks).alias("block")).agg(F.sort_array(F.collect_list(items), asc=False).alias("items"))
        # The longest documents come first, so that shorter ones decide them.
        first = F.col("items")[0]
        start = F.struct(
            F.struct(first["unit"].alias("unit"), first["words"].alias("words"), first["p"].alias("p")).alias("open"),
            F.array().cast("array<struct<unit:struct<id:bigint,text:bigint>,words:double,p:double>>").alias("done"),
        )
        merged = F.aggregate(F.slice("items", 2, F.size("items")), start, _merge)
        rounded = stored(block.select("source", "rows", merged.alias("m")))
        done = rounded.select(F.explode("m.done").alias("d")).select("d.unit", F.col("d.p").cast("int").alias("extra"))
        decided = done if decided is None else decided.unionAll(done)
        units = rounded.select("source", "rows", "m.open.*")
        if reach >= most_rows:
            # Nothing is left to trade with: the nearer whole number misses the target least.
            last = units.select("unit", (F.col("p") >= 0.5).cast("int").alias("extra"))
            return decided.unionAll(last)


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Copies of every document that bring each source near its target of words.

    Returns one row per input row: ``id_column, size, source_size, target,
    taken, copies, text_hash``; ``taken`` is ``copies * size``. ``share`` is
    the size of the mix against the input. A null text has size 0, a null source is
    a source of its own, rows equal in id, source and text get equal copies.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(source_column).alias("source"), F.xxhash64(text_column).alias("text"), word_count(F.col(text_column)).alias("size"))
    units = stored(rows.groupBy("id", "source", "text", "size").agg(F.count("*").alias("times")))
    sizes = units.groupBy("source").agg(F.sum(F.col("size") * F.col("times")).alias("source_size"), F.count("*").alias("rows"))
    targets = stored(source_targets(sizes, weights, share, most))
    units = units.join(targets, units["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = units.withColumn("rate", rate).withColumn("unit", F.struct("id", "text"))
    p = F.col("rate") - F.floor("rate")
    open_units = units.where((F.col("size") > 0) & (p > 0)).select("source", "rows", "unit", (F.col("size") * F.col("times")).cast("double").alias("words"), p.alias("p"))
    most_rows = targets.agg(F.max("rows")).first()[0] or 1
    extra = _round(open_units, most_rows)
    chosen = units.join(extra.withColumnRenamed("unit", "of"), F.col("unit").eqNullSafe(F.col("of")), "left")
    copies = (F.floor("rate") + F.coalesce("extra", F.lit(0))).cast("int")
    return chosen.select(
        F.col("id").alias(id_column),
        "size",
        "source_size",
        "target",
        (F.col("size") * copies).alias("taken"),
        copies.alias("copies"),
        F.col("text").alias("text_hash"),
        F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("_row"),
    ).drop("_row")
