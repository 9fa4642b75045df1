"""Table sinks: Parquet with overwrite, optional range layout for point lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partitions: int | None = None,
                sort_by: list[str] | None = None, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path``, replacing what is there.

    ``partitions`` sets the file count for small results. ``sort_by`` range-partitions
    and sorts the rows so each file and row group covers a narrow key range; a filter on
    the key then skips files and row groups by their min/max statistics.
    """
    out = df
    if sort_by:
        n = partitions or df.sparkSession.sparkContext.defaultParallelism
        out = out.repartitionByRange(n, *sort_by).sortWithinPartitions(*sort_by)
    elif partitions:
        out = out.coalesce(partitions) if partitions == 1 else out.repartition(partitions)
    w = out.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, partitions: int | None = None) -> str:
    """CSV with a header row that loses nothing: every field is quoted, text keeps its spaces, and
    timestamps have microseconds and their offset."""
    out = df.coalesce(partitions) if partitions else df
    (out.write.mode("overwrite").option("header", True).option("quoteAll", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))
    return path
