"""CSV extract jobs over the raw lines of every extract file: header normalization,
bad-line quarantine and assembly of the typed churn table.

Each file has its own header (line 1). Header facts are computed once per file (a
table with one row per file) and joined to the data lines by ``source_file``; every
other step is a column expression on the line, so the work spreads over the lines of
all files, and a single very large file is split like any other input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmscope.session import output_path
from crmscope.sources import sinks
from crmscope.sources import export_lines as xl
from crmscope.sources.tables import export_lines

# Churn columns taken from the extracts: (name, kind) in output order.
CHURN_EXTRACT_COLUMNS = [
    ("customer_id", "id"), ("tenure_months", "number"), ("account_tier", "text"),
    ("contract_type", "text"), ("renewal_probability", "number"), ("daily_active_users", "number"),
    ("feature_adoption_pct", "number"), ("support_tickets", "number"), ("csat_score", "number"),
    ("nps_score", "number"), ("churn", "flag"),
]


def header_fields(lines: DataFrame) -> DataFrame:
    """One row per header field: source_file, position, raw_name, normalized_name, collision."""
    head = lines.where(F.col("line_number") == 1).select(
        "source_file", F.posexplode(xl.field_values(xl.strip_bom(F.col("line")))).alias("pos", "raw_name"))
    named = head.select("source_file", (F.col("pos") + 1).cast("int").alias("position"), "raw_name",
                        xl.normalize_name(F.col("raw_name")).alias("normalized_name"))
    dup = named.groupBy("source_file", "normalized_name").agg(F.count(F.lit(1)).alias("_n"))
    return named.join(dup, ["source_file", "normalized_name"]).select(
        "source_file", "position", "raw_name", "normalized_name", (F.col("_n") > 1).alias("collision"))


def header_layout(lines: DataFrame, columns=CHURN_EXTRACT_COLUMNS) -> DataFrame:
    """Per file: header field count and the 1-based position of each wanted column (first
    occurrence; null when absent)."""
    hf = header_fields(lines)
    wanted = [c for c, _ in columns]
    return hf.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("header_fields"),
        *[F.min(F.when(F.col("normalized_name") == c, F.col("position"))).alias(f"pos_{c}") for c in wanted])


def data_lines(lines: DataFrame) -> DataFrame:
    layout = header_layout(lines).select("source_file", "header_fields")
    data = lines.where(F.col("line_number") > 1)
    return data.join(layout, "source_file", "left").withColumn("fields", F.size(xl.raw_fields(F.col("line"))))


def bad_lines(lines: DataFrame) -> DataFrame:
    d = data_lines(lines)
    blank = F.trim(F.col("line")) == ""
    return d.withColumn("bad", blank | F.col("header_fields").isNull() | (F.col("fields") != F.col("header_fields")))


def export_header_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    return header_fields(export_lines(spark, data_dir))


def export_bad_line_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bad data lines with their exact content; writes the quarantine (quoted CSV) and the
    good/bad counts per file."""
    checked = bad_lines(export_lines(spark, data_dir))
    root = output_path(spark, "exports", out_dir=out_dir)
    bad = checked.where("bad").select("source_file", "line_number", F.col("line").alias("content"))
    sinks.write_table(bad, f"{root}/quarantine")
    sinks.write_csv(spark.read.parquet(f"{root}/quarantine"), f"{root}/quarantine_csv")
    counts = checked.groupBy("source_file").agg(F.count_if(~F.col("bad")).alias("good_lines"),
                                                F.count_if(F.col("bad")).alias("bad_lines"))
    sinks.write_table(counts, f"{root}/line_counts")
    return spark.read.parquet(f"{root}/quarantine")


def assemble_rows(lines: DataFrame, layout: DataFrame | None = None, columns=CHURN_EXTRACT_COLUMNS) -> DataFrame:
    """Typed rows from every file's kept data lines (non-empty, not too many fields)."""
    layout = header_layout(lines, columns) if layout is None else layout
    wanted = [c for c, _ in columns]
    any_wanted = F.lit(False)
    for c in wanted:
        any_wanted = any_wanted | F.col(f"pos_{c}").isNotNull()
    layout = layout.where(any_wanted)
    data = lines.where(F.col("line_number") > 1).join(layout, "source_file")
    data = data.withColumn("_f", xl.field_values(F.col("line")))
    kept = data.where((F.trim(F.col("line")) != "") & (F.size("_f") <= F.col("header_fields")))

    def value(c):
        return F.when(F.col(f"pos_{c}").isNotNull(), F.try_element_at(F.col("_f"), F.col(f"pos_{c}")))

    kinds = {"id": xl.as_whole_id, "number": xl.as_decimal, "text": xl.clean_field, "flag": xl.as_flag, "date": xl.as_date}
    return kept.select("source_file", F.col("line_number").cast("bigint"),
                       *[kinds[k](value(c)).alias(c) for c, k in columns])


def churn_extract_assembly(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stack every extract into one typed churn table; writes it and a per-file report."""
    return assemble_extracts(spark, export_lines(spark, data_dir), output_path(spark, "exports", out_dir=out_dir))


def assemble_extract_files(spark: SparkSession, folder: str, glob: str = "*.csv", out_dir: str | None = None) -> DataFrame:
    """The same for a folder of CSV extract files, subfolders included."""
    return assemble_extracts(spark, xl.read_extract_lines(spark, folder, glob), output_path(spark, "export_files", out_dir=out_dir))


def assemble_extracts(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    # One row per file, used by both outputs: computed once.
    layout = header_layout(lines).cache()
    rows = assemble_rows(lines, layout)
    sinks.write_table(rows, f"{root}/churn_table")
    report = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines")).join(
        layout, "source_file", "left").select(
        "source_file", "lines",
        F.when(F.col("header_fields").isNull(), "unreadable")
        .when(F.coalesce(*[F.col(f"pos_{c}") for c, _ in CHURN_EXTRACT_COLUMNS]).isNull(), "no_churn_columns")
        .otherwise("read").alias("status"))
    sinks.write_table(report, f"{root}/file_report", partitions=1)
    layout.unpersist()
    return spark.read.parquet(f"{root}/churn_table")
