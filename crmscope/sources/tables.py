"""Readers of the CRM star schema: one Parquet dataset per table under a data folder."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmscope.session import path_exists

DIMENSIONS = ("dim_geography", "dim_industry", "dim_product")
FACTS = ("fact_customers", "fact_transactions", "fact_engagement_events",
         "fact_usage_monthly", "crm_export_lines")

# Columns of the seven data sets as they are delivered in CSV files.
DATASETS = {
    "dim_geography": "geo_id bigint, country string, region string, sub_region string, currency string, market_size_musd double",
    "dim_industry": "industry_id bigint, industry_name string, sector string, regulatory_risk string",
    "dim_product": "product_id bigint, product_name string, product_family string, billing_model string, "
                   "list_price_usd double, launched_at timestamp",
    "fact_customers": "customer_id bigint, account_name string, geo_id bigint, industry_id bigint, product_id bigint, "
                      "account_tier string, contract_type string, legal_entity_type string, hq_vs_billing string, "
                      "csm_assigned string, onboarding_completed string, qbr_completed_last_6m string, health_score string, "
                      "price_sensitivity string, customer_since timestamp, tenure_months double, last_invoice_amount_usd double, "
                      "lifetime_revenue_usd double, add_on_revenue_usd double, next_quarter_revenue_usd double, "
                      "acv_local double, acv_usd double, subscription_value_local double, daily_active_users double, "
                      "monthly_active_users double, feature_adoption_pct double, sessions_per_user_day double, "
                      "avg_session_minutes double, integrations_count double, custom_reports_count double, "
                      "automations_active double, api_calls_monthly double, mobile_users_pct double, support_tickets double, "
                      "csat_score double, nps_score double, renewal_probability double, renewal_risk_flag int, churn int, "
                      "updated_at timestamp",
    "fact_transactions": "transaction_id bigint, customer_id bigint, product_id bigint, transaction_date timestamp, "
                         "fiscal_quarter string, transaction_amount_local double, currency string, fx_rate_to_usd double, "
                         "discount_pct double, quantity bigint, unit_price double, sales_channel string, payment_status string, "
                         "invoice_note string, ingested_at timestamp",
    "fact_engagement_events": "event_id bigint, customer_id bigint, user_ref string, session_ref string, event_ts timestamp, "
                              "event_type string, channel string, duration_sec double, properties string, ingested_at timestamp",
    "fact_usage_monthly": "customer_id bigint, usage_month date, daily_active_users double, monthly_active_users double, "
                          "sessions double, feature_adoption_pct double, api_calls bigint, support_tickets bigint, "
                          "storage_gb double, reported_at timestamp",
}


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """``<name>.parquet`` in the data folder if it exists, else ``<name>``."""
    path = os.path.join(data_dir, f"{name}.parquet")
    return path if path_exists(spark, path) else os.path.join(data_dir, name)


def fingerprint(spark: SparkSession, data_dir: str, names: Iterable[str]) -> str:
    """Changes whenever a file of the tables is added, removed or rewritten; reads no content."""
    parts = []
    for name in names:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(spark, data_dir, name))
        r = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("h")).first()
        parts.append(f"{name}:{r.n}:{r.h}")
    return ",".join(parts)


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read one table; an explicit column list keeps the scan's ReadSchema narrow."""
    df = spark.read.parquet(table_path(spark, data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def transactions(spark, data_dir, columns=None):
    return read_table(spark, data_dir, "fact_transactions", columns)


def customers(spark, data_dir, columns=None):
    return read_table(spark, data_dir, "fact_customers", columns)


def engagement_events(spark, data_dir, columns=None):
    return read_table(spark, data_dir, "fact_engagement_events", columns)


def usage_monthly(spark, data_dir, columns=None):
    return read_table(spark, data_dir, "fact_usage_monthly", columns)


def export_lines(spark, data_dir, columns=None):
    return read_table(spark, data_dir, "crm_export_lines", columns)


def dimension(spark, data_dir, name, columns=None):
    return read_table(spark, data_dir, name, columns)
