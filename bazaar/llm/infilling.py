"""Texts rearranged for fill-in-the-middle training.

A text is cut into prefix, middle and suffix at two characters. Where a
character stands among the bytes is looked up in a learned index: straight lines
over the starts of all characters of a block, none of them further off than one
byte can tell, and for every character the difference from its line. Text of one
alphabet follows long lines, so the index takes about a byte a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm import text as tx

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Characters of the longest lines.
LONGEST = 1 << 16
#: Furthest that a character may be from its line.
BOUND = 127


class CharacterIndex:
    """Byte offset of every character of a block, and of its end, by its rank.

    ``firsts`` holds the rank where each line begins, ``bases`` and ``slopes`` the
    lines, ``residuals`` what to add to the line at each rank.
    """

    def __init__(self, data: np.ndarray) -> None:
        offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        self.residuals = np.zeros(len(offsets), np.int8)
        lines = []
        firsts, width = np.arange(0, len(offsets), LONGEST), LONGEST
        while len(firsts):
            lasts = np.minimum(firsts + width, len(offsets)) - 1
            slopes = (offsets[lasts] - offsets[firsts]) / np.maximum(lasts - firsts, 1)
            n = lasts - firsts + 1
            line = np.repeat(np.arange(len(firsts)), n)
            step = np.arange(len(line)) - np.repeat(np.cumsum(n) - n, n)
            ranks = firsts[line] + step
            off = offsets[ranks] - self._on(offsets[firsts][line], slopes[line], step)
            fits = np.maximum.reduceat(np.abs(off), np.cumsum(n) - n) <= BOUND
            self.residuals[ranks[fits[line]]] = off[fits[line]]
            lines.append((firsts[fits], offsets[firsts[fits]], slopes[fits]))
            # A line that strays too far is replaced by two of half the length.
            width //= 2
            firsts = np.concatenate([firsts[~fits], firsts[~fits] + width])
            firsts = firsts[firsts < len(offsets)]
        firsts, bases, slopes = (np.concatenate(column) for column in zip(*lines))
        order = np.argsort(firsts)
        self.firsts, self.bases, self.slopes = firsts[order], bases[order], slopes[order]

    @staticmethod
    def _on(bases: np.ndarray, slopes: np.ndarray, steps: np.ndarray) -> np.ndarray:
        return bases + np.floor(slopes * steps).astype(np.int64)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """Predicted by the line, then corrected by the residual."""
        line = np.searchsorted(self.firsts, ranks, "right") - 1
        return self._on(self.bases[line], self.slopes[line], ranks - self.firsts[line]) + self.residuals[ranks]


def _arrange(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    prefix, suffix, middle = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))
    for rows, data, offsets in tx.blocks(batches, column):
        index = CharacterIndex(data)
        forms, cuts = rows.column("form").to_pylist(), np.stack([rows.column(name).to_numpy() for name in ("prefix_chars", "middle_chars")], axis=1)
        # Characters before each row of the block.
        before = np.concatenate([[0], np.cumsum(rows.column("n").to_numpy())])[:-1]
        cuts = index.offsets(before[:, None] + np.cumsum(cuts, axis=1))
        data = data.tobytes()
        made = []
        for form, start, (first, second), end in zip(forms, offsets[:-1].tolist(), cuts.tolist(), offsets[1:].tolist()):
            a, b, c = data[start:first], data[first:second], data[second:end]
            if form == "psm":
                made.append(b"".join((prefix, a, suffix, c, middle, b)))
            elif form == "spm":
                made.append(b"".join((suffix, c, prefix, a, middle, b)))
            else:
                made.append(data[start:end])
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(made, pa.binary()).cast(pa.string())], names=[*rows.schema.names, "output"])


def fill_in_middle(docs: DataFrame, percent: int = 90, suffix_first_percent: int = 20, seed: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Texts with their middle moved to the end: ``id_column, text, n, form, prefix_chars, middle_chars, output``.

    ``percent`` of the texts are rearranged, ``suffix_first_percent`` of those in
    the form ``spm``, the others as ``psm``; the rest stay ``plain``, as do empty texts
    and texts that hold one of the marks. Cuts and forms depend on seed and id
    alone, so reruns agree and rows of one id are drawn alike; rows without id
    share one draw. ``n`` counts characters. ``text`` is the input, null made empty; other
    columns are left out.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)

    def number(k: int) -> Column:
        return F.conv(F.substring("_drawn", 8 * k + 1, 8), 16, 10).cast("long")

    text = F.col("text")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    plain = (F.col("n") == 0) | marked | (number(2) % 100 >= percent)
    cuts = [number(k) % (F.col("n") + 1) for k in (0, 1)]
    rows = docs.select(F.col(id_column), F.coalesce(text_column, F.lit("")).alias("text"), drawn.alias("_drawn"))
    rows = rows.withColumn("n", F.char_length("text").cast("long"))
    rows = rows.withColumn("form", F.when(plain, "plain").when(number(3) % 100 < suffix_first_percent, "spm").otherwise("psm"))
    rows = rows.withColumn("prefix_chars", F.when(F.col("form") == "plain", 0).otherwise(F.least(*cuts)))
    rows = rows.withColumn("middle_chars", F.when(F.col("form") == "plain", 0).otherwise(F.greatest(*cuts) - F.col("prefix_chars"))).drop("_drawn")
    schema = T.StructType([*(T.StructField(field.name, field.dataType) for field in rows.schema), T.StructField("output", T.StringType())])
    made = rows.mapInArrow(partial(_arrange, column="text"), schema)
    known = F.col("form") != "plain"
    return made.withColumns({name: F.when(known, F.col(name)) for name in ("prefix_chars", "middle_chars")})


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from. The marks stand nowhere else in it."""
    psm = F.split(F.substring(output, len(PREFIX) + 1, 2**31 - 1), f"{SUFFIX}|{MIDDLE}")
    spm = F.split(F.substring(output, len(SUFFIX) + 1, 2**31 - 1), f"{PREFIX}|{MIDDLE}")
    return F.when(form == "psm", F.concat(psm[0], psm[2], psm[1])).when(form == "spm", F.concat(spm[1], spm[2], spm[0])).otherwise(output)
