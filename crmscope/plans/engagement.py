"""Engagement log jobs: event validation with a quarantine, product sessions, 90-day
frequency features for churn, and the most active customers.

Events are first reduced to one copy per ``event_id`` (re-deliveries are copies; the
latest delivery is kept). Every per-customer figure is an aggregate with a map-side
partial step, so the customer that owns a large share of events is combined before
the shuffle.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmscope.functions.columns import norm_key, utc_date
from crmscope.operators.dedup import latest_per_key
from crmscope.session import output_path
from crmscope.sources import sinks
from crmscope.sources.tables import engagement_events

# Event types of the product log, compared trimmed and lower-cased.
KNOWN_EVENT_TYPES = ("login", "feature_use", "report_run", "api_call", "dashboard_view", "export",
                     "support_ticket_opened", "support_ticket_closed", "invite_sent", "logout")

DEFAULT_AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)


def unique_events(spark: SparkSession, data_dir: str, columns) -> DataFrame:
    cols = list(dict.fromkeys(["event_id", *columns, "ingested_at"]))
    return latest_per_key(engagement_events(spark, data_dir, cols), "event_id", "ingested_at")


def is_json_object(c):
    """True when the whole text is one JSON object in the strict syntax.

    Spark's parser stops at the end of the first value. Inside brackets it has to read on, so text after
    the object is an error or a second element; text that closes one kind of bracket fails in the other.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit("["), F.col(c), F.lit("]")), "array<map<string,string>>", strict)
    named = F.from_json(F.concat(F.lit('{"x":'), F.col(c), F.lit("}")), "map<string,map<string,string>>", strict)
    return F.coalesce((F.size(listed) == 1) & listed[0].isNotNull() & (F.size(named) == 1) & named["x"].isNotNull(), F.lit(False))


def validation_reasons(events: DataFrame) -> DataFrame:
    """Adds ``reason``: the first failing check, or null for a valid event."""
    et = norm_key("event_type")
    reason = (F.when(F.col("customer_id").isNull(), F.lit("missing_customer"))
              .when(et.isNull() | ~et.isin(*KNOWN_EVENT_TYPES), F.lit("unknown_event_type"))
              .when(F.col("properties").isNotNull() & ~is_json_object("properties"), F.lit("bad_properties")))
    return events.withColumn("reason", reason)


def engagement_event_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the valid events (type tidied) and the quarantine; returns the quarantine."""
    ev = unique_events(spark, data_dir, ["customer_id", "user_ref", "session_ref", "event_ts", "event_type",
                                         "channel", "duration_sec", "properties"])
    checked = validation_reasons(ev)
    root = output_path(spark, "engagement", out_dir=out_dir)
    checked_path = f"{root}/checked"
    sinks.write_table(checked, checked_path)
    checked = spark.read.parquet(checked_path)
    good = checked.where(F.col("reason").isNull()).drop("reason") \
        .withColumn("event_type", norm_key("event_type"))
    sinks.write_table(good, f"{root}/valid_events")
    bad = checked.where(F.col("reason").isNotNull()).select("event_id", "reason")
    sinks.write_table(bad, f"{root}/quarantine")
    counts = checked.groupBy(F.coalesce(F.col("reason"), F.lit("valid")).alias("reason")) \
        .agg(F.count(F.lit(1)).alias("events"))
    sinks.write_table(counts, f"{root}/validation_counts", partitions=1)
    return spark.read.parquet(f"{root}/quarantine")


def engagement_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = unique_events(spark, data_dir, ["customer_id", "user_ref", "session_ref", "event_ts",
                                         "channel", "duration_sec"])
    return ev.groupBy("session_ref").agg(
        F.min("customer_id").alias("customer_id"), F.min("event_ts").alias("started_at"),
        F.max("event_ts").alias("ended_at"), F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_ref").alias("users"),
        F.coalesce(F.sum("duration_sec"), F.lit(0.0)).alias("duration_sec"),
        F.array_sort(F.collect_set("channel")).alias("channels"))


def engagement_frequency_features(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                                  days: int = 90) -> DataFrame:
    """Per-customer counts over [as_of - days, as_of) and recency as of ``as_of``."""
    ev = unique_events(spark, data_dir, ["customer_id", "user_ref", "event_ts", "event_type"])
    end = F.lit(as_of).cast("timestamp")
    start = end - F.expr(f"INTERVAL {days} DAYS")
    ev = ev.where(F.col("customer_id").isNotNull() & (F.col("event_ts") < end))
    inw = (F.col("event_ts") >= start)
    et = norm_key("event_type")

    def n_if(cond):
        # Events are unique per event_id here, so a conditional count is the distinct count.
        return F.count_if(inw & cond)

    out = ev.groupBy("customer_id").agg(
        n_if(F.lit(True)).alias("events_90d"), n_if(et == "login").alias("logins_90d"),
        n_if(et == "feature_use").alias("feature_uses_90d"),
        n_if(et == "support_ticket_opened").alias("tickets_90d"),
        F.count_distinct(F.when(inw, F.col("user_ref"))).alias("users_90d"),
        F.count_distinct(F.when(inw, utc_date("event_ts", spark))).alias("active_days_90d"),
        F.max("event_ts").alias("last_event_ts"))
    micros = F.unix_micros(end) - F.unix_micros(F.col("last_event_ts"))
    return out.withColumn("days_since_last", F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def most_active_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    ev = unique_events(spark, data_dir, ["customer_id"]).where(F.col("customer_id").isNotNull())
    per = ev.groupBy("customer_id").agg(F.count(F.lit(1)).alias("events"))
    total = per.agg(F.sum("events")).first()[0] or 0
    top = per.orderBy(F.col("events").desc(), F.col("customer_id")).limit(k)
    # The window runs over the k rows left after the limit.
    w = Window.orderBy(F.col("events").desc(), F.col("customer_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "events",
                      (F.col("events") / F.lit(float(total) if total else None)).alias("share"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_EVENTS = """WITH ev AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC) AS rn
                 FROM fact_engagement_events) t WHERE rn = 1)"""

_KNOWN = ", ".join(f"'{t}'" for t in KNOWN_EVENT_TYPES)

ENGAGEMENT_EVENT_VALIDATION_SQL = _EVENTS + f"""
SELECT event_id, reason FROM (
  SELECT event_id,
         CASE WHEN customer_id IS NULL THEN 'missing_customer'
              WHEN event_type IS NULL OR lower(trim(event_type)) NOT IN ({_KNOWN}) THEN 'unknown_event_type'
              WHEN properties IS NOT NULL AND NOT (CASE WHEN json_valid(properties)
                   THEN json_type(properties) = 'OBJECT' ELSE false END) THEN 'bad_properties' END AS reason
  FROM ev) WHERE reason IS NOT NULL"""

ENGAGEMENT_SESSIONS_SQL = _EVENTS + """
SELECT session_ref, min(customer_id) AS customer_id, min(event_ts) AS started_at, max(event_ts) AS ended_at,
       count(DISTINCT event_id) AS events, count(DISTINCT user_ref) AS users,
       coalesce(sum(duration_sec), 0) AS duration_sec, list_sort(list(DISTINCT channel)) AS channels
FROM ev GROUP BY session_ref"""

ENGAGEMENT_FREQUENCY_FEATURES_SQL = _EVENTS + """,
e AS (SELECT * FROM ev WHERE customer_id IS NOT NULL AND event_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00'),
w AS (SELECT *, event_ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 90 DAY AS inw,
             lower(trim(event_type)) AS et FROM e)
SELECT customer_id,
       count(DISTINCT event_id) FILTER (WHERE inw) AS events_90d,
       count(DISTINCT event_id) FILTER (WHERE inw AND et = 'login') AS logins_90d,
       count(DISTINCT event_id) FILTER (WHERE inw AND et = 'feature_use') AS feature_uses_90d,
       count(DISTINCT event_id) FILTER (WHERE inw AND et = 'support_ticket_opened') AS tickets_90d,
       count(DISTINCT user_ref) FILTER (WHERE inw) AS users_90d,
       count(DISTINCT CAST(event_ts AS DATE)) FILTER (WHERE inw) AS active_days_90d,
       max(event_ts) AS last_event_ts,
       CAST(floor((epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(max(event_ts))) / 86400000000.0)
            AS INTEGER) AS days_since_last
FROM w GROUP BY customer_id"""

MOST_ACTIVE_CUSTOMERS_SQL = _EVENTS + """,
per AS (SELECT customer_id, count(*) AS events FROM ev WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY events DESC, customer_id) AS INTEGER) AS rank, customer_id, events,
       events / (SELECT sum(events) FROM per) AS share
FROM per ORDER BY events DESC, customer_id LIMIT 10"""
