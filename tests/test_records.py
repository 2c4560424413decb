"""Records over several lines, against a reader that goes through a file character by character. All lines are made up."""

from __future__ import annotations

import random

import pytest

from bazaar.jobs import ingest
from bazaar.sources.records import join_records


def records(lines: list[str]) -> list[tuple[str, int]]:
    """Text and number of lines of every record."""
    found, held, quoted = [], [], False
    for line in lines:
        held.append(line)
        at, field_start = 0, not quoted
        while at < len(line):
            if quoted:
                if line[at] == '"' and line[at : at + 2] == '""':
                    at += 1
                elif line[at] == '"':
                    quoted = False
            elif line[at] == '"' and field_start:
                quoted = True
            field_start = not quoted and line[at] == ","
            at += 1
        if not quoted:
            found.append(("\n".join(held), len(held)))
            held = []
    return found


@pytest.mark.parametrize("block", [3, 10_000])
def test_records_are_joined_across_blocks(spark, block):
    source = random.Random(21)
    files: dict[str, list[str]] = {}
    for k in range(30):
        files[f"landing/order_reviews/{k}.csv"] = ["".join(source.choice('",,a b""') for _ in range(source.choice([0, 1, 3, 8, 20]))) for _ in range(40)]
    files["landing/order_reviews/open.csv"] = ["a,b", 'c,"never', "ends", ""]
    rows = [(1000 * f + k, name, k + 2, line) for f, (name, lines) in enumerate(files.items()) for k, line in enumerate(lines)]
    rows += [(-1, "landing/order_reviews/0.csv", 1, 'header "'), (-2, "landing/orders/0.csv", 2, "other")]
    source.shuffle(rows)
    given = spark.createDataFrame(rows, "line_id long, file_name string, line_number long, line string").repartition(5)
    found: dict[str, list] = {}
    for r in sorted(join_records(given, "order_reviews", block).collect(), key=lambda r: r.line_number):
        found.setdefault(r.file_name, []).append(r)
        assert r.line_id % 1000 + 2 == r.line_number
    for name, lines in files.items():
        assert [(r.line, r.line_count) for r in found[name]] == records(lines), name


def test_multiline_reviews_are_loaded(spark, odd_dir):
    """Everything that line-by-line ingest keeps, and the reviews with line breaks that it loses."""
    single = ingest.ingest_table(spark, odd_dir, "order_reviews")
    rows = ingest.ingest_multiline(spark, odd_dir)
    joined = rows.where("line_count > 1").collect()
    assert joined and all("\n" in (r.review_comment_message or "") + (r.review_comment_title or "") for r in joined)
    assert rows.where("line_count = 1").drop("line_count").exceptAll(single).isEmpty()
    inside = {(r.file_name, r.line_number + k) for r in joined for k in range(r.line_count)}
    lost = single.exceptAll(rows.where("line_count = 1").drop("line_count")).collect()
    assert {(r.file_name, r.line_number) for r in lost} <= inside
