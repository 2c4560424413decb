"""The command-line runner finds every job and writes a result."""

from __future__ import annotations

import pytest

from bazaar import cli
from bazaar.jobs import ingest


def test_cli_lists_jobs_and_writes_output(spark, small_dir, tmp_path):
    jobs = cli.available_jobs()
    assert {"order_facts", "ingest_all", "quality_report", "cancellation_rates"} <= set(jobs)
    out = str(tmp_path / "rates")
    assert cli.main(["cancellation_rates", small_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() == jobs["cancellation_rates"](spark, small_dir).count()


def test_csv_exports_are_loaded_from_any_path(spark, tmp_path):
    """Made-up seller files: first lines are skipped unread, quotes and wrong lines follow the rules of line ingest."""
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "one.csv").write_text('not a header"\nid1,01001,"são, paulo",SP\n\nid2,None,"a ""b""",\ntoo,few\n')
    (tmp_path / "a" / "two.csv").write_text("﻿h,h,h,h\n id3 ,2,c\\,d\nid4,3,x y,RJ")
    out = str(tmp_path / "typed")
    for name, expected in (("*.csv", {"id1", "id2", " id3 ", "id4"}), ("two.csv", {" id3 ", "id4"})):
        assert cli.main(["load_csv_exports", f"{tmp_path}/a/{name}", "--table", "sellers", "--output", out]) == 0
        rows = {r.seller_id: tuple(r)[1:] for r in ingest.read_loaded(spark, "sellers", out).collect()}
        assert set(rows) == expected and rows["id4"] == ("3", "x y", "RJ")
        assert rows[" id3 "] == ("2", "c\\", "d")
    with pytest.raises(ValueError):
        ingest.load_csv_exports(spark, str(tmp_path / "missing"), "buyers", out)
    with pytest.raises(SystemExit):
        cli.main(["load_csv_exports", str(tmp_path), "--table", "buyers", "--output", out])
