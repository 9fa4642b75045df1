"""Raw CSV extracts as lines: reading extract folders, splitting CSV fields, and
normalizing header names.

Extract files are handled as a table of ``(source_file, line_number, line)`` so that
each file keeps its own header and the parsing runs as column expressions over all
files at once. Fields are split with one linear regular expression that honours
double-quoted fields (a quoted field may hold commas and doubled quotes).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# One CSV field after its separating comma: a double-quoted field (with "" escapes) or a
# run of non-commas. Lines are matched with a comma put in front of them, so every match
# is non-empty and an empty first field is not skipped.
# The possessive loop keeps no backtracking state, so a field may be of any length.
FIELD_PATTERN = r',("(?:[^"]|"")*+"|[^,]*+)'
BOM = "\ufeff"
# Field texts read as missing, compared trimmed and case-insensitively.
NULL_TOKENS = ("", "na", "n/a", "null", "none", "nan", "-")
# Header spellings of the customer key.
KEY_ALIASES = ("customer id", "customer_id", "customerid")
# An optionally signed decimal: digits with at most one point, no exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def raw_fields(line: Column) -> Column:
    """Array of the raw field texts of a CSV line (quotes still on quoted fields)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Value of one CSV field: surrounding quotes removed and doubled quotes undone."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, 2, F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def field_values(line: Column) -> Column:
    return F.transform(raw_fields(line), unquote)


def strip_bom(c: Column) -> Column:
    return F.regexp_replace(c, "^" + BOM, "")


def normalize_name(raw: Column) -> Column:
    """Trim, lower-case, spaces to underscores; customer key aliases become customer_id."""
    t = F.lower(F.trim(raw))
    n = F.regexp_replace(t, " ", "_")
    return F.when(t.isin(*KEY_ALIASES), F.lit("customer_id")).otherwise(n)


def is_null_token(v: Column) -> Column:
    return v.isNull() | F.lower(F.trim(v)).isin(*NULL_TOKENS)


def clean_field(v: Column) -> Column:
    """Trimmed field text, null for a missing-value token."""
    return F.when(~is_null_token(v), F.trim(v))


def as_decimal(v: Column) -> Column:
    """Double of a plain signed decimal text, null for anything else."""
    t = clean_field(v)
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def as_whole_id(v: Column) -> Column:
    """Integer id of a decimal text with no fractional part (7000001234.0 -> 7000001234)."""
    t = clean_field(v)
    d = F.when(t.rlike(DECIMAL_PATTERN), t).try_cast("decimal(38,10)")
    return F.when(d.isNotNull() & (d == F.floor(d)), d.try_cast("bigint"))


def as_date(v: Column) -> Column:
    """A real calendar date written YYYY-MM-DD or DD/MM/YYYY with all its digits, null for anything else."""
    t = clean_field(v)
    parts = F.regexp_extract(t, "^([0-9]{2})/([0-9]{2})/([0-9]{4})$", 3), F.substring(t, 4, 2), F.substring(t, 1, 2)
    return F.when(t.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), t).when(parts[0] != "", F.concat_ws("-", *parts)).try_cast("date")


def as_flag(v: Column) -> Column:
    """1 for 1 or yes, 0 for 0 or no (any case), else null."""
    t = F.lower(clean_field(v))
    return F.when(t.isin("1", "yes"), F.lit(1)).when(t.isin("0", "no"), F.lit(0)).cast("int")


def read_extract_lines(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """Every extract file under ``root`` as ``(source_file, line_number, line)``.

    Files are found recursively; unreadable files are skipped (``ignoreCorruptFiles``). Large
    files are read in splits by many tasks. A line's number is its place in its split plus
    the lines in earlier splits of the file, known from one small row per split. A leading
    byte-order mark is no part of the first line.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
             .option("ignoreCorruptFiles", "true").text(root)
             .select(F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("split"),
                     F.col("value").alias("line"), F.monotonically_increasing_id().alias("at")))
    earlier = Window.partitionBy("source_file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("source_file", "split").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "source_file", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(splits, ["source_file", "split"]).select(
        "source_file", (F.col("at") + F.col("shift")).cast("bigint").alias("line_number"), "line")
