"""Records of CSV exports whose quoted fields run over several lines.

Whether a line begins inside a quoted field depends on every line before it. What
a line does to that state does not: each line leaves the state alone, turns it
round, or sets it. Such steps can be combined in blocks, the blocks combined in turn, and
the state at every line read off, so a file of any length is handled by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.sources.landing import LINE_COLUMNS, landing_prefix
from bazaar.sources.schemas import bronze_schema

#: Line numbers that form a block.
BLOCK_LINES = 10_000

_QUOTED = '"[^"]*+(?:""[^"]*+)*+'
# Whole fields, each after a comma, then a quoted one that does not end.
_LEFT_OPEN = f'^(?:,(?:{_QUOTED}"[^,]*+|[^,"][^,]*+|(?=,|\\z)))*+,{_QUOTED}\\z'


def _after(turns: Column, fixed: Column, before: Column) -> Column:
    """State after a run of steps: ``fixed`` is what the last setting step left, less all turns up to it."""
    return F.pmod(turns + F.coalesce(fixed, before), F.lit(2))


def join_records(lines: DataFrame, table: str, block_lines: int = BLOCK_LINES) -> DataFrame:
    """``line_id, file_name, line_number, line, line_count``: the records of one table, each as one text.

    A line that ends inside a quoted field continues on the next one, after a line
    feed. A quote opens a field only as its first character. Lines are ordered by number, then
    id; the ids and numbers are those of the first line. Line 1 of a file is its header.
    A record still open at the end of its file is left out, before it is put together.
    """
    bronze_schema(table)
    rows = lines.where(F.col("file_name").startswith(landing_prefix(table)) & (F.col("line_number") > 1)).select(*LINE_COLUMNS, "line")
    closed, opened = (F.concat(F.lit(start), "line").rlike(_LEFT_OPEN).cast("int") for start in (",", ',"'))
    rows = rows.withColumns({"block": F.floor(F.col("line_number") / block_lines), "closed": closed, "opened": opened})

    so_far = Window.partitionBy("file_name", "block").orderBy("line_number", "line_id").rowsBetween(Window.unboundedPreceding, 0)
    blocks_so_far = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    earlier_blocks = Window.partitionBy("file_name").orderBy("block")
    rows = rows.withColumn("turns", F.sum((F.col("closed") > F.col("opened")).cast("int")).over(so_far))
    rows = rows.withColumn("fixed", F.last(F.when(F.col("closed") == F.col("opened"), F.col("closed") - F.col("turns")), ignorenulls=True).over(so_far))

    place = F.struct("line_number", "line_id")
    blocks = rows.groupBy("file_name", "block").agg(F.max_by(F.struct("turns", "fixed"), place).alias("last")).select("file_name", "block", "last.*")
    # The same sums over blocks: turns add up, and a fixed state counts the turns before its block off.
    blocks = blocks.withColumn("all_turns", F.sum("turns").over(blocks_so_far))
    blocks = blocks.withColumn("all_fixed", F.last(F.col("fixed") + F.col("turns") - F.col("all_turns"), ignorenulls=True).over(blocks_so_far))
    state = _after(F.col("all_turns"), F.col("all_fixed"), F.lit(0))
    blocks = blocks.withColumn("at_start", F.coalesce(F.lag(state).over(earlier_blocks), F.lit(0))).select("file_name", "block", "at_start")

    rows = rows.join(blocks, ["file_name", "block"]).withColumn("open", _after(F.col("turns"), F.col("fixed"), F.col("at_start")))
    in_block = Window.partitionBy("file_name", "block").orderBy("line_number", "line_id")
    first = F.coalesce(F.lag("open").over(in_block), F.col("at_start")) == 0
    rows = rows.withColumn("first", first.cast("int")).withColumn("record", F.sum("first").over(so_far))
    # Records are numbered through the file; its last line tells whether the last record ends.
    counts = rows.groupBy("file_name", "block").agg(F.sum("first").alias("records"), F.max_by("open", place).alias("open"))
    whole_file = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counts = counts.select("file_name", "block", (F.sum("records").over(blocks_so_far) - F.col("records")).alias("before"), F.sum("records").over(whole_file).alias("total"), F.last("open").over(whole_file).alias("unended"))
    rows = rows.join(counts, ["file_name", "block"]).withColumn("record", F.col("record") + F.col("before"))
    rows = rows.where((F.col("unended") == 0) | (F.col("record") < F.col("total")))

    parts = F.array_sort(F.collect_list(F.struct("line_number", "line_id", "line")))
    records = rows.groupBy("file_name", "record").agg(parts.alias("parts"))
    start = F.col("parts")[0]
    return records.select(start["line_id"].alias("line_id"), "file_name", start["line_number"].alias("line_number"), F.array_join("parts.line", "\n").alias("line"), F.size("parts").cast("long").alias("line_count"))
