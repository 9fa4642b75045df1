"""Import of the data sets from CSV files into typed tables, with a profile of what arrived."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmscope.operators.profiling import distinct_counts, null_profile
from crmscope.session import dataset_tag, output_path
from crmscope.sources.csv_files import file_report, read_csv, scan_files
from crmscope.sources.sinks import write_table
from crmscope.sources.tables import DATASETS


def profile_table(df: DataFrame, name: str) -> DataFrame:
    """Rows, nulls and exact distinct values of each column."""
    return null_profile(df).join(distinct_counts(df).drop("rows"), "column_name").select(
        F.lit(name).alias("table_name"), "column_name", F.col("rows").cast("bigint").alias("row_count"),
        F.col("null_count").cast("bigint"), F.col("distinct_values").cast("bigint").alias("distinct_count"))


def import_csv_datasets(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load ``<csv_dir>/<data set>/*.csv`` into one typed Parquet table for each of the seven data sets.

    Values stay as they are in the files; only an empty field is null. Files that can't be read are
    skipped and listed, with the reason, in the table ``skipped_files``. Returns the profile of the
    loaded tables: one row per table and column.
    """
    root = output_path(spark, "imported", dataset_tag(csv_dir), out_dir=out_dir)
    profiles, skipped = [], []
    for name, ddl in DATASETS.items():
        source, schema = os.path.join(csv_dir, name), T.StructType.fromDDL(ddl)
        splits = scan_files(spark, source)
        write_table(read_csv(spark, source, schema, null_tokens=(), splits=splits), f"{root}/{name}")
        profiles.append(profile_table(spark.read.parquet(f"{root}/{name}"), name))
        skipped.append(file_report(spark, source, splits, schema.names).where("problem IS NOT NULL")
                       .select(F.lit(name).alias("table_name"), "path", "problem"))
    write_table(reduce(DataFrame.union, skipped), f"{root}/skipped_files", partitions=1)
    return reduce(DataFrame.union, profiles)
