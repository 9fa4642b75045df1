"""Data preparation jobs over whole tables, each a function of (spark, data folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmscope.llm.benchmark_overlap import find_benchmark_passages
from crmscope.llm.byte_bpe import decode_tokens, encode_texts, load_ranks
from crmscope.llm.dataset_manifest import as_text, dataset_manifest, fold, proof_text, row_digest
from crmscope.llm.language_model import score_texts
from crmscope.llm.main_text import extract_main_text
from crmscope.llm.near_duplicates import link_near_duplicates
from crmscope.llm.nearest_vectors import nearest_vectors as find_nearest
from crmscope.llm.repeated_passages import remove_repeated_passages
from crmscope.llm.source_divergence import source_divergence as find_divergences
from crmscope.llm.source_mixing import mix_sources
from crmscope.llm.text_language import identify_languages
from crmscope.llm.text_quality import rate_texts
from crmscope.llm.web_archive import read_archives, write_archives
from crmscope.session import scratch_path
from crmscope.sources.tables import read_table


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that also stand elsewhere."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return remove_repeated_passages(docs, length=35).select(
        "doc.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of each document under links of 85% shared three-word shingles."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return link_near_duplicates(docs, shingle_words=3, similarity="0.85").select(
        "doc_id", "n_shingles", "component_id", "kept")


def rank_file(folder: str | None = None) -> str:
    """The rank file in the folder of public tokenizers, by default ``$TOKENIZER_DIR``."""
    return "file://" + os.path.abspath(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and the bytes they decode to, both as digests."""
    ranks = load_ranks(spark, rank_file())
    encoded = encode_texts(read_table(spark, data_dir, "documents", ["doc_id", "text"]), ranks)
    return decode_tokens(encoded, ranks).select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "source"])
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts of each document, its distance from its language and whether it is kept."""
    return rate_texts(read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"]))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document from its text, its declared language and its source."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang", "source"])
    return identify_languages(docs, host=F.col("source")).drop("key")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document under a model learnt from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all vectors for every fiftieth id."""
    vectors = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    return find_nearest(vectors, F.col("vec_id") % 50 == 0, k=5)


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url", "html"])
    return extract_main_text(pages).select("page.page_id", "page.url", "text", F.length("text").cast("bigint").alias("n_chars"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files and report each record as read back."""
    path = scratch_path(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages", ["page_id", "url", "html"]), path)
    return read_archives(spark, path, payloads=False).where("last").select(
        F.col("page_id").cast("bigint"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("bigint"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in a passage of ten words from a benchmark, and from which items."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    found = find_benchmark_passages(docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"]), length=10)
    hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, run: n + run.end - run.start)
    return found.select("doc.doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def dataset_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle proof for each document, tried on a copy of the table in which every seventh row by hash has changed."""
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = read_table(spark, data_dir, "documents", fields)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0,
                     row_digest(*[F.col("n_chars") + 1 if f == "n_chars" else f for f in fields]))
    proofs = dataset_manifest(docs, fields, keep=[changed.alias("changed")])
    proofs = proofs.withColumn("folded", fold(F.coalesce("row.changed", "leaf"), F.col("path")))
    return proofs.select("row.doc_id", *[as_text(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")],
                         F.sha2(proof_text(F.col("path")), 256).alias("proof_sha256"), as_text(F.col("folded")).alias("folded_root"),
                         (F.col("folded") == F.col("root")).alias("verified"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the wording of each source differs from the other sources of its language, and its telling terms."""
    return find_divergences(read_table(spark, data_dir, "documents", ["lang", "source", "text"]))
