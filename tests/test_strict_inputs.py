"""Hand-written expectations for odd inputs and repeated runs; all rows are made up."""

from datetime import date, datetime

from pyspark.sql import functions as F

from crmscope.functions.columns import norm_key
from crmscope.plans.engagement import is_json_object
from crmscope.plans.usage import USAGE_COLUMNS, usage_snapshot_upsert
from crmscope.sources.export_lines import field_values


def test_json_objects_are_strict(spark):
    cases = {'{"a":1}': True, "{}": True, ' {"a":{"b":[1,2]}} ': True, '{"a":1}x': False, '{"a":1}}': False, "{'a':1}": False,
             "[1]": False, "1": False, '{"a":': False, '{"a":1},{"b":2}': False, "": False}
    rows = spark.createDataFrame([(c,) for c in cases], "c string").select("c", is_json_object("c").alias("ok")).collect()
    assert {r.c: r.ok for r in rows} == cases


def test_white_space_of_any_kind_is_trimmed(spark):
    assert spark.range(1).select(norm_key(F.lit("\t GOLD\r\n"))).first()[0] == "gold"


def test_long_quoted_fields_parse(spark):
    line = 'a,"' + "x" * 100_000 + '""' * 5_000 + '",c'
    fields = spark.createDataFrame([(line,)], "line string").select(field_values(F.col("line"))).first()[0]
    assert [len(x) for x in fields] == [1, 105_000, 1]


def test_usage_snapshots_of_a_merged_year_arrive(spark, tmp_path):
    def write(rows):
        full = [(c, date(2024, 1, 1), dau, *[None] * 6, reported) for c, dau, reported in rows]
        kinds = ["bigint", "date", *["double"] * 4, "bigint", "bigint", "double", "timestamp"]
        spark.createDataFrame(full, ", ".join(f"{c} {k}" for c, k in zip(USAGE_COLUMNS, kinds))) \
            .write.mode("overwrite").parquet(str(tmp_path / "in" / "fact_usage_monthly.parquet"))

    def current():
        rows = usage_snapshot_upsert(spark, str(tmp_path / "in"), out_dir=str(tmp_path / "out")).collect()
        return {r.customer_id: r.daily_active_users for r in rows}

    first = [(1, 10.0, datetime(2024, 2, 1))]
    write(first)
    assert current() == {1: 10.0}
    write([*first, (1, 11.0, datetime(2024, 3, 1)), (2, 5.0, datetime(2024, 3, 1))])
    assert current() == {1: 11.0, 2: 5.0}
    assert current() == {1: 11.0, 2: 5.0}
