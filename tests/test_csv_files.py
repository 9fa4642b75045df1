import csv
import random

import pytest
from pyspark.sql import types as T

from crmscope.sources.csv_files import file_report, normalize_names, read_csv, scan_files
from crmscope.sources.sinks import write_csv


def test_read_csv_drops_surplus_rows_and_pads_short_ones(spark, tmp_path):
    # made-up extract for the test
    p = tmp_path / "x.csv"
    p.write_text("a,b\n1,2\n3,4,5\n6\nNA,n/a\n", encoding="utf-8")
    got = [tuple(r) for r in read_csv(spark, str(p)).collect()]
    assert sorted(got, key=str) == sorted([("1", "2"), ("6", None), (None, None)], key=str)


def made_up_rows(seed, n):
    r = random.Random(seed)
    parts = ["x", ",", '"', "\n", "\r\n", " ", "\\", "NA", "日本", "\n\n", "long " * 40]
    return [(i, "".join(r.choices(parts, k=r.randint(0, 8)))) for i in range(n)]


def test_many_tasks_read_one_file_with_line_breaks_in_fields(spark, tmp_path):
    """Equal to Python's own reader, with file splits far smaller than some fields."""
    rows = made_up_rows(3, 400) + [(400, "line\n" * 3000), (401, '"\n"')]
    with (tmp_path / "a.csv").open("w", encoding="utf-8", newline="") as f:
        csv.writer(f, lineterminator="\n").writerows([("id", "text"), *rows])
    with (tmp_path / "b.csv").open("w", encoding="utf-8", newline="") as f:
        csv.writer(f, lineterminator="\r\n").writerows([("Text", "ID"), ("other order", 500), ("", 501)])
    schema = T.StructType.fromDDL("id int, text string")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        assert scan_files(spark, str(tmp_path)).where("inside").count() > 3
        got = read_csv(spark, str(tmp_path), schema, null_tokens=()).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = [(i, t or None) for i, t in rows] + [(500, "other order"), (501, None)]
    assert sorted((r.id, r.text) for r in got if r.text) == sorted(x for x in want if x[1])
    assert len(got) == len(want)


def test_written_csv_comes_back_as_it_was(spark, tmp_path):
    df = spark.createDataFrame(made_up_rows(5, 200), "id int, text string").selectExpr(
        "id", "text", "id / 7D AS share", "timestamp_micros(1700000000000000 + id * 1000001) AS at", "date_add(DATE'2020-02-28', id) AS day")
    write_csv(df, str(tmp_path / "t"))
    got = read_csv(spark, str(tmp_path / "t"), df.schema, null_tokens=())
    assert sorted(map(tuple, got.collect())) == [(i, text or None, *others) for i, text, *others in df.orderBy("id").collect()]


def test_unreadable_files_are_reported_and_skipped(spark, tmp_path):
    # made-up files, three of them broken on purpose
    (tmp_path / "good.csv").write_text("a,b\n1,NA\n", encoding="utf-8")
    (tmp_path / "open.csv").write_text('a,b\n1,"2\n3,4\n', encoding="utf-8")
    (tmp_path / "empty.csv").write_text("", encoding="utf-8")
    (tmp_path / "other.csv").write_text("x,y\n1,2\n", encoding="utf-8")
    path, schema = str(tmp_path), T.StructType.fromDDL("a int, b string")
    found = {r.path.rsplit("/", 1)[1]: r.problem for r in file_report(spark, path, scan_files(spark, path), schema.names).collect()}
    assert found == {"good.csv": None, "open.csv": "a quoted field is never closed", "empty.csv": "the file is empty or can't be read",
                     "other.csv": "the header has none of the columns"}
    assert [tuple(r) for r in read_csv(spark, path, schema, null_tokens=()).collect()] == [(1, "NA")]


def test_normalize_names(spark):
    df = spark.createDataFrame([(1, 2)], "`Customer_ID` int, `CSAT Score` int")
    assert normalize_names(df, "title").columns == ["Customer_Id", "Csat_Score"]
    assert normalize_names(df, "lower").columns == ["customer_id", "csat_score"]
    clash = spark.createDataFrame([(1, 2)], "`a b` int, `a_b` int")
    with pytest.raises(ValueError):
        normalize_names(clash)
