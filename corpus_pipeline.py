"""From raw documents to token ids: the corpus preparation pipeline.

Each stage takes (spark, docs, data folder) and returns a DataFrame, which is written as Parquet
and read again as the next stage's documents. All stages but the last keep the columns of the
documents table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmscope.llm.byte_bpe import encode_texts, load_ranks
from crmscope.llm.jobs import rank_file
from crmscope.llm.near_duplicates import link_near_duplicates
from crmscope.llm.repeated_passages import remove_repeated_passages
from crmscope.llm.source_mixing import mix_sources
from crmscope.llm.text_language import identify_languages
from crmscope.session import scratch_path
from crmscope.sources.tables import read_table


def row_key() -> Column:
    """The hash of id and text by which the operators name a row."""
    return F.xxhash64("doc_id", "text")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is in a known language."""
    found = identify_languages(docs, host=F.col("source")).where("kept").select("key")
    return docs.withColumn("key", row_key()).join(found, "key", "left_semi").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    groups = link_near_duplicates(docs, shingle_words=5, similarity="0.8").where("kept")
    alone = F.coalesce(F.hex("component"), F.col("key").cast("string"))
    chosen = groups.groupBy(alone.alias("group")).agg(F.min("key").alias("key")).select("key")
    return docs.withColumn("key", row_key()).join(chosen, "key", "left_semi").dropDuplicates(["key"]).select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that also stand elsewhere, otherwise as they were; one with no other words goes."""
    left = remove_repeated_passages(docs, layout=True).where("n_removed < n_words")
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("bigint")}
    return left.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    copies = mix_sources(docs).groupBy("key").agg(F.sum("copies").cast("int").alias("copies")).where("copies > 0")
    rows = docs.withColumn("key", row_key()).dropDuplicates(["key"]).join(copies, "key")
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encode_texts(docs, load_ranks(spark, rank_file())).withColumn("n_tokens", F.size("token_ids"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeated_passages),
    ("source_mix", mixed_sources),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
