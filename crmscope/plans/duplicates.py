"""Customers that were entered more than once under nearly the same account name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmscope.operators.components import connected_components
from crmscope.plans.customers import current
from crmscope.session import ensure_checkpoint_dir, output_path
from crmscope.sources import sinks


def name_key(c) -> Column:
    """A name's letters and digits, lower-cased: case, white space and punctuation don't matter."""
    return F.regexp_replace(F.lower(c), r"[^\p{L}\p{Nd}]", "")


def one_edit_links(names: DataFrame, key: str, name: str) -> DataFrame:
    """``a``, ``b``: keys of rows whose names differ by one inserted, deleted or replaced character.

    ``names`` has one row per distinct name; empty names are linked to none. Each name is spelled once without each of its characters.
    Two names differ in one replaced character if they leave the same rest without the character at the
    same place, and in one inserted character if one of them is the other's rest. So both kinds are equality
    joins that meet linked names only. The joins carry hashes; the names themselves settle each link.
    All tables grow with the names, so they are merged: a broadcast would hold every name on the driver.
    """
    names = names.where(F.length(name) > 0)
    places = F.sequence(F.lit(1), F.length(name))
    rest = F.transform(places, lambda i: F.xxhash64(F.concat(F.substring(F.col(name), F.lit(1), i - 1),
                                                             F.substring(F.col(name), i + 1, F.length(name)))))
    rests = names.select(F.col(key).alias("a"), F.posexplode(rest).alias("place", "rest"))
    others = rests.withColumnRenamed("a", "b")
    replaced = rests.join(others.hint("merge"), ["place", "rest"]).where("a < b").select("a", "b")
    whole = names.select(F.col(key).alias("b"), F.xxhash64(name).alias("rest"))
    inserted = rests.join(whole.hint("merge"), "rest").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    found = replaced.union(inserted).distinct()
    spelled = names.select(F.col(key).alias("k"), F.col(name).alias("n"))
    return found.join(spelled.toDF("a", "name_a").hint("merge"), "a").join(spelled.toDF("b", "name_b").hint("merge"), "b") \
        .where(F.levenshtein("name_a", "name_b") == 1).select("a", "b")


def duplicate_accounts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customers in groups of two or more that share an account name or are linked by names one character apart.

    Names count by their letters and digits; a name without any links to none. The linked pairs are written
    for review, with both names: customers of one name are paired with the first of them, and the first
    customers of two names with each other, so that a name held by very many customers adds one pair for each.
    """
    ensure_checkpoint_dir(spark)
    root = output_path(spark, "duplicate_accounts", out_dir=out_dir)
    records = current(spark, data_dir, ["account_name"]).select("customer_id", "account_name", name_key("account_name").alias("name")) \
        .where("name <> ''").checkpoint()
    names = records.groupBy("name").agg(F.min("customer_id").alias("first_id"), F.count(F.lit(1)).alias("customers")).checkpoint()
    links = one_edit_links(names, "first_id", "name").checkpoint()

    same = records.join(names.hint("merge"), "name").where("customer_id <> first_id").select(F.col("first_id").alias("a"), F.col("customer_id").alias("b"))
    stored = records.select("customer_id", "account_name")
    review = same.union(links).join(stored.toDF("a", "account_name").hint("merge"), "a") \
        .join(stored.toDF("b", "other_account_name").hint("merge"), "b")
    sinks.write_table(review.select(F.col("a").alias("customer_id"), F.col("b").alias("other_customer_id"),
                                    "account_name", "other_account_name"), f"{root}/linked_pairs")

    groups = names.join(connected_components(links).hint("merge"), F.col("first_id") == F.col("node"), "left") \
        .select("name", "customers", F.coalesce("component", "first_id").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.sum("customers").alias("group_size")).where("group_size > 1")
    return records.join(groups.join(sizes.hint("merge"), "group_id").hint("merge"), "name").select("customer_id", "group_id", "group_size", "account_name")
