"""CSV line ingest against a plain-Python reading of the same rules."""

from __future__ import annotations

import csv
import io
import math
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from bazaar import cli
from bazaar.jobs import ingest as ingest_jobs
from bazaar.sources import landing
from bazaar.sources.catalog import Lake
from bazaar.sources.schemas import TABLE_NAMES, bronze_schema

NUMBER = re.compile(r"^\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$")
DATE_TIME = re.compile(r"^(\d{4})-(\d{1,2})-(\d{1,2})(?: (\d{1,2}):(\d{1,2}):(\d{1,2}))?$")


def py_fields(line: str):
    try:
        rows = list(csv.reader(io.StringIO(line)))
    except csv.Error:
        return None
    return rows[0] if rows else []


def py_cast(text, kind):
    """(ok, value) for one field under the ingest rules."""
    if text is None or text in ("", "None"):
        return True, None
    if kind == "string":
        return True, text
    if kind in ("double", "bigint"):
        if not NUMBER.match(text):
            return False, None
        value = float(text.strip())
        if kind == "double":
            return True, value
        if math.isnan(value) or math.isinf(value):
            return False, None
        n = int(value)
        return (-(2**63) <= n < 2**63), n
    m = DATE_TIME.match(text)
    if not m or m.group(1) == "0000":
        return False, None
    parts = [int(g) if g is not None else 0 for g in m.groups()]
    try:
        return True, datetime(*parts)
    except ValueError:
        return False, None


def py_ingest(lines, table):
    schema = bronze_schema(table)
    kinds = [f.dataType.simpleString().replace("timestamp", "ts") for f in schema.fields]
    kept, rejected = {}, {}
    for r in lines:
        if not r.file_name.startswith(f"landing/{table}/") or r.line_number <= 1 or r.line == "":
            continue
        fields = py_fields(r.line)
        if fields is None or len(fields) != len(schema.fields):
            rejected[r.line_id] = "arity"
            continue
        values, ok = [], True
        for text, kind in zip(fields, kinds):
            good, v = py_cast(text, kind)
            ok = ok and good
            values.append(v)
        if ok:
            kept[r.line_id] = tuple(values)
        else:
            rejected[r.line_id] = "cast"
    return kept, rejected


def _same_value(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@pytest.mark.parametrize("table", TABLE_NAMES)
def test_ingest_matches_plain_python_on_odd_lines(spark, odd_dir, table):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    lines_df = spark.read.parquet(f"{odd_dir}/landing_lines.parquet")
    lines = lines_df.collect()
    kept, rejected = py_ingest(lines, table)
    columns = [f.name for f in bronze_schema(table).fields]
    got = {r.line_id: tuple(r[c] for c in columns) for r in landing.ingest_table(lines_df, table).collect()}
    assert set(got) == set(kept)
    for line_id, values in kept.items():
        assert all(_same_value(a, b) for a, b in zip(got[line_id], values)), (line_id, got[line_id], values)
    got_rej = {r.line_id: r.reason for r in landing.rejected_lines(lines_df, table).collect()}
    assert got_rej == rejected


def test_unknown_table_fails_before_reading(spark, tmp_path):
    with pytest.raises(ValueError):
        ingest_jobs.ingest_table(spark, str(tmp_path / "no-such-folder"), "payments")


def test_made_up_lines_cover_quoting_casts_and_broken_records(spark):
    # Made-up export lines for this test only.
    rows = [
        (1, "landing/order_items/a.csv", 1, "order_id,order_item_id,product_id,seller_id,x,price,freight_value"),
        (2, "landing/order_items/a.csv", 2, "o1,1,p1,s1,2018-01-03 00:00:00,10.10,2.20"),
        (3, "landing/order_items/a.csv", 3, "o1,2.0,p2,s2,2018-01-03,20.20,3.30"),
        (4, "landing/order_items/a.csv", 4, "o2,2.9,p1,s1,2018-03-03,5.00, 1e1 "),
        (5, "landing/order_items/a.csv", 5, "o3,1,p1,s1,2018-1-3 4:5:6,NaN,inf"),
        (6, "landing/order_items/a.csv", 6, "o4,abc,p1,s1,2018-03-03,5.00,1.00"),
        (7, "landing/order_items/a.csv", 7, "o5,1,p1,s1,2018-03-03T10:00:00,5.00,1.00"),
        (8, "landing/order_items/a.csv", 8, "o6,1,p1,s1,03/03/2018,5.00,1.00"),
        (9, "landing/order_items/a.csv", 9, '"o7,x",1,"p""1",s1,2018-03-03,5.00,1.00'),
        (10, "landing/order_items/a.csv", 10, "o8,1,p1,s1,2018-03-03,5.00"),
        (11, "landing/order_items/a.csv", 11, "o9,1,p1,s1,2018-03-03,5.00,1.00,extra"),
        (12, "landing/order_items/a.csv", 12, ""),
        (13, "landing/order_items/a.csv", 13, 'o10,1,p1,s1,2018-03-03,"5.0'),
        (14, "landing/order_items/a.csv", 14, "o11,None,,s1,,12,5"),
        (15, "landing/order_items/a.csv", 15, "o12,inf,p1,s1,2018-03-03,1,1"),
        (16, "landing/order_items/a.csv", 16, "o13,1,p1,s1,2018-02-30,1,1"),
    ]
    lines = spark.createDataFrame(rows, "line_id bigint, file_name string, line_number bigint, line string")
    kept = {r.line_id: r for r in landing.ingest_table(lines, "order_items").collect()}
    assert sorted(kept) == [2, 3, 4, 5, 9, 14]
    assert kept[3].order_item_id == 2 and kept[4].order_item_id == 2
    assert kept[4].freight_value == 10.0
    assert math.isnan(kept[5].price) and math.isinf(kept[5].freight_value)
    assert kept[5].shipping_limit_date == datetime(2018, 1, 3, 4, 5, 6)
    assert kept[9].order_id == "o7,x" and kept[9].product_id == 'p"1'
    assert kept[14].order_item_id is None and kept[14].product_id is None and kept[14].price == 12.0
    reasons = {r.line_id: r.reason for r in landing.rejected_lines(lines, "order_items").collect()}
    assert reasons == {6: "cast", 7: "cast", 8: "cast", 10: "arity", 11: "arity", 13: "arity", 15: "cast", 16: "cast"}


def test_ingest_all_counts_and_rerun(spark, odd_dir, tmp_path):
    lines = spark.read.parquet(f"{odd_dir}/landing_lines.parquet")
    lake = Lake(spark, str(tmp_path / "lake"), prefix="t_ingest_")
    first = {r.table_name: r for r in ingest_jobs.load_all(lines, lake).collect()}
    again = {r.table_name: r for r in ingest_jobs.load_all(lines, lake).collect()}
    assert first == again
    rejected = landing.rejected_rows(lines)
    for t in TABLE_NAMES:
        r = first[t]
        assert r.data_lines == r.rows_kept + r.rows_rejected
        assert spark.table(lake.table_name("bronze", t)).count() == r.rows_kept
        assert rejected.where(F.col("table_name") == t).count() == r.rows_rejected
        expected_lines = lines.where(
            F.col("file_name").startswith(f"landing/{t}/") & (F.col("line_number") > 1) & (F.col("line") != "")
        ).count()
        assert r.data_lines == expected_lines


def test_resume_replaces_partial_output(spark, odd_dir, tmp_path):
    lines = spark.read.parquet(f"{odd_dir}/landing_lines.parquet")
    lake = Lake(spark, str(tmp_path / "lake"), prefix="t_resume_")
    ingest_jobs.load_all(lines, lake, run_id="r1", tables=TABLE_NAMES[:2])
    cut = TABLE_NAMES[2]
    cols = [f.name for f in bronze_schema(cut).fields]
    partial = landing.ingest_table(lines, cut).select(*cols)
    partial.write.mode("append").parquet(lake.path("bronze", cut))
    partial.write.mode("append").parquet(lake.path("bronze", cut))
    ingest_jobs.load_all(lines, lake, run_id="r1")
    for t in TABLE_NAMES:
        cols = [f.name for f in bronze_schema(t).fields]
        stored = spark.table(lake.table_name("bronze", t))
        expected = landing.ingest_table(lines, t).select(*cols)
        assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0


def test_csv_export_files_keep_and_reject_under_any_projection(spark, tmp_path):
    # Made-up export file for this test only.
    (tmp_path / "sellers-1.csv").write_text(
        "seller_id,seller_zip_code_prefix,seller_city,seller_state\n"
        "s1,06900,embu-guaçu,sp\n"
        's2,13450,"santa bárbara, d\'oeste",sp\n'
        "s3,01001,sao paulo,sp,extra\n"
        "s4,None,,RJ\n"
        's5,"a""b",x\n',
        encoding="utf-8",
    )
    kept, rejected = landing.read_csv_exports(spark, str(tmp_path), "sellers")
    rows = {r.seller_id: r for r in kept.collect()}
    assert sorted(rows) == ["s1", "s2", "s4"]
    assert rows["s2"].seller_city == "santa bárbara, d'oeste"
    assert rows["s4"].seller_zip_code_prefix is None and rows["s4"].seller_city is None
    # Counting one column must not skip the field-count check.
    assert kept.select("seller_id").count() == 3
    assert rejected.select("reason").count() == 2
    assert {r.reason for r in rejected.collect()} == {"arity"}


def test_integers_stay_within_64_bits(spark):
    texts = ["9223372036854775808", "-9223372036854775808", "9e18", "-1e19", "nan", "12.9"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(landing.parse_long(F.col("t"))).collect()]
    assert got == [None, -(2**63), 9 * 10**18, None, None, 12]


def test_csv_folder_loads_from_the_command_line(spark, tmp_path):
    # Made-up export files.
    folder = tmp_path / "exports" / "order_payments"
    folder.mkdir(parents=True)
    header = ",".join(f.name for f in bronze_schema("order_payments").fields)
    (folder / "a.csv").write_text(f"{header}\no1,1,credit_card,3,10.5\no2,1,voucher,x,1\no3,1\n")
    out = str(tmp_path / "out")
    assert cli.main(["ingest_csv", str(tmp_path / "exports"), "--table", "order_payments", "--output", out]) == 0
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [("o1", 1, "credit_card", 3, 10.5)]
