"""How revenue moves from quarter to quarter, what reports miss because of empty fields, and what
closed quarters will still gain from late invoice lines."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmscope.functions.columns import label_quarter, label_well_formed, label_year, net_revenue, sum_or_zero, utc_wall_clock
from crmscope.plans import revenue as rv
from crmscope.plans.engagement import DEFAULT_AS_OF
from crmscope.sources.tables import transactions


def quarter_number(label: str = "fiscal_quarter") -> Column:
    return label_year(label) * 4 + label_quarter(label) - 1


def revenue_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly revenue bridge: opening revenue, what new, returned, growing, shrinking and lost customers change, and closing revenue.

    Each customer's quarter also stands as the previous one in the quarter after it, so that both
    meet by key. A customer has one row per quarter; the window for its first one is a few dozen rows.
    """
    active = rv.customer_quarter_revenue(spark, data_dir).where(label_well_formed()).select(
        "customer_id", quarter_number().alias("number"), "revenue_usd",
        F.min(quarter_number()).over(Window.partitionBy("customer_id")).alias("first"))
    sides = active.select("customer_id", "first", F.explode(F.array(
        F.struct(F.col("number"), F.col("revenue_usd").alias("now"), F.lit(None).cast("double").alias("before")),
        F.struct((F.col("number") + 1).alias("number"), F.lit(None).cast("double").alias("now"), F.col("revenue_usd").alias("before")))).alias("s"))
    moves = sides.groupBy("customer_id", "first", "s.number").agg(F.max("s.now").alias("now"), F.max("s.before").alias("before"))
    now, before = F.col("now"), F.col("before")
    new, lost = now.isNotNull() & (F.col("number") == F.col("first")), now.isNull()
    returned = now.isNotNull() & before.isNull() & (F.col("number") > F.col("first"))
    change = now - before
    per = moves.groupBy("number").agg(
        sum_or_zero(before).alias("opening_usd"), sum_or_zero(F.when(new, now)).alias("new_usd"), sum_or_zero(F.when(returned, now)).alias("returned_usd"),
        sum_or_zero(F.when(change > 0, change)).alias("expansion_usd"), sum_or_zero(F.when(change < 0, change)).alias("contraction_usd"),
        sum_or_zero(F.when(lost, -before)).alias("lost_usd"), sum_or_zero(now).alias("closing_usd"),
        F.count_if(new).alias("new_customers"), F.count_if(lost).alias("lost_customers"))
    every = active.agg(F.min("number").alias("a"), F.max("number").alias("b")).where("a IS NOT NULL").select(F.explode(F.sequence("a", "b")).alias("number"))
    return every.join(per, "number", "left").na.fill(0).select(
        F.floor(F.col("number") / 4).cast("int").alias("year"), (F.col("number") % 4 + 1).cast("int").alias("quarter"),
        *[c for c in per.columns if c != "number"]).orderBy("year", "quarter")


def revenue_gap_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter, revenue of complete lines and of lines whose empty fields other fields make up for."""
    extra = ("transaction_date", "quantity", "unit_price")
    lines = rv.latest_lines(transactions(spark, data_dir, [*rv.LINE_COLUMNS, *extra, "ingested_at"]), extra)
    day = utc_wall_clock("transaction_date", spark)
    fill = {"fiscal_quarter": F.concat(F.lit("Q"), F.quarter(day).cast("string"), F.lit("-"), F.date_format(day, "yyyy")),
            "transaction_amount_local": F.col("quantity") * F.col("unit_price"), "discount_pct": F.lit(0.0)}
    filled = F.lit(False)
    for column, value in fill.items():
        filled = filled | (F.col(column).isNull() & value.isNotNull())
    whole = lines.withColumn("filled", filled).withColumns({c: F.coalesce(c, v) for c, v in fill.items()}).where(rv.is_clean())
    return whole.groupBy("fiscal_quarter").agg(
        sum_or_zero(F.when(~F.col("filled"), net_revenue())).alias("reported_usd"), sum_or_zero(F.when(F.col("filled"), net_revenue())).alias("recovered_usd"),
        F.count_if(~F.col("filled")).alias("reported_lines"), F.count_if("filled").alias("recovered_lines"))


def late_revenue_estimate(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """What each closed quarter's revenue will come to, from how full older quarters were at the same age.

    A version of a line counts from its load to the load of the next version. One pass with these
    intervals gives every quarter's revenue as known at every date in question.
    """
    lines = transactions(spark, data_dir, [*rv.LINE_COLUMNS, "ingested_at"]).where(F.col("ingested_at") < F.lit(as_of))
    until = F.lead("ingested_at").over(Window.partitionBy("transaction_id").orderBy("ingested_at"))
    versions = lines.withColumn("until", until).where(rv.is_clean()).where(label_well_formed())
    end = F.add_months(F.make_date(label_year(), label_quarter() * 3, F.lit(1)), 1).cast("timestamp")
    versions = versions.withColumn("end", end).where(F.col("end") <= F.lit(as_of)).withColumn("net", net_revenue())

    # Ages of the quarters that closed within the last year, five at most.
    closed = [datetime(as_of.year + y, m, 1, tzinfo=as_of.tzinfo) for y in (-1, 0) for m in (1, 4, 7, 10)]
    ages = [a.days for a in (as_of - d for d in closed) if timedelta(0) <= a < timedelta(365)]

    def known(at: Column) -> Column:
        return F.when((F.col("ingested_at") < at) & (F.col("until").isNull() | (F.col("until") >= at)), F.col("net"))
    per = versions.groupBy("fiscal_quarter", "end").agg(
        F.count_if(F.col("until").isNull()).alias("lines"), sum_or_zero(known(F.lit(as_of))).alias("known_usd"),
        *[sum_or_zero(known(F.col("end") + F.make_dt_interval(F.lit(a)))).alias(f"after_{a}") for a in ages]).where("lines > 0")
    age = F.floor((F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("end")) / 86_400_000_000).cast("int")
    per = per.withColumn("age_days", age)
    # One row: sums over all quarters of a year of age or more.
    old = per.where("age_days >= 365").agg(F.sum("known_usd").alias("all"), *[F.sum(f"after_{a}").alias(f"after_{a}") for a in ages]).first()
    share = F.when(F.col("age_days") >= 365, 1.0)
    for a in ages:
        if old["all"] and old[f"after_{a}"]:
            share = share.when(F.col("age_days") == a, old[f"after_{a}"] / old["all"])
    return per.withColumn("arrived_share", share).select(
        "fiscal_quarter", "age_days", "known_usd", "arrived_share", (F.col("known_usd") / F.col("arrived_share")).alias("expected_usd"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

REVENUE_MOVEMENT_SQL = "WITH cq AS (" + rv.CUSTOMER_QUARTER_REVENUE_SQL + """),
a AS (SELECT customer_id AS c, CAST(right(fiscal_quarter, 4) AS INT) * 4 + CAST(fiscal_quarter[2] AS INT) - 1 AS n, revenue_usd AS r
      FROM cq WHERE regexp_full_match(fiscal_quarter, 'Q[1-4]-[0-9]{4}')),
q AS (SELECT unnest(range((SELECT min(n) FROM a), (SELECT max(n) + 1 FROM a))) AS n),
m AS (SELECT q.n, c.c, now.r AS now, before.r AS before, now.c IS NOT NULL AS is_now, before.c IS NOT NULL AS was, f.first < q.n AS known
      FROM q, (SELECT DISTINCT c FROM a) c JOIN (SELECT c, min(n) AS first FROM a GROUP BY c) f ON f.c = c.c
      LEFT JOIN a now ON now.c = c.c AND now.n = q.n LEFT JOIN a before ON before.c = c.c AND before.n = q.n - 1)
SELECT CAST(n // 4 AS INT) AS year, CAST(n % 4 + 1 AS INT) AS quarter, coalesce(sum(before), 0) AS opening_usd,
       coalesce(sum(now) FILTER (is_now AND NOT known), 0) AS new_usd, coalesce(sum(now) FILTER (is_now AND known AND NOT was), 0) AS returned_usd,
       coalesce(sum(now - before) FILTER (now > before), 0) AS expansion_usd, coalesce(sum(now - before) FILTER (now < before), 0) AS contraction_usd,
       coalesce(-sum(before) FILTER (was AND NOT is_now), 0) AS lost_usd, coalesce(sum(now), 0) AS closing_usd,
       count(*) FILTER (is_now AND NOT known) AS new_customers, count(*) FILTER (was AND NOT is_now) AS lost_customers
FROM m GROUP BY n"""

REVENUE_GAP_RECOVERY_SQL = """
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn FROM fact_transactions) t WHERE rn = 1),
f AS (SELECT customer_id, fx_rate_to_usd AS fx, fiscal_quarter IS NULL OR transaction_amount_local IS NULL OR discount_pct IS NULL AS filled,
             coalesce(fiscal_quarter, 'Q' || quarter(transaction_date) || '-' || year(transaction_date)) AS fiscal_quarter,
             coalesce(transaction_amount_local, quantity * unit_price) AS amount, coalesce(discount_pct, 0) AS discount FROM l),
w AS (SELECT *, amount * fx * (1 - discount / 100) AS net FROM f
      WHERE customer_id IS NOT NULL AND fiscal_quarter IS NOT NULL AND amount IS NOT NULL AND fx IS NOT NULL)
SELECT fiscal_quarter, coalesce(sum(net) FILTER (NOT filled), 0) AS reported_usd, coalesce(sum(net) FILTER (filled), 0) AS recovered_usd,
       count(*) FILTER (NOT filled) AS reported_lines, count(*) FILTER (filled) AS recovered_lines
FROM w GROUP BY 1"""

LATE_REVENUE_ESTIMATE_SQL = """
WITH t AS (SELECT *, CAST(right(fiscal_quarter, 4) AS INT) AS y, CAST(fiscal_quarter[2] AS INT) AS q FROM fact_transactions
           WHERE ingested_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' AND (fiscal_quarter IS NULL OR regexp_full_match(fiscal_quarter, 'Q[1-4]-[0-9]{4}'))),
ends AS (SELECT DISTINCT fiscal_quarter, CAST(make_date(y, q * 3, 1) + INTERVAL 1 MONTH AS DATE) AS e FROM t WHERE fiscal_quarter IS NOT NULL),
aged AS (SELECT *, DATE '2025-01-01' - e AS age FROM ends WHERE e <= DATE '2025-01-01'),
cuts AS (SELECT DISTINCT r.fiscal_quarter, a.age AS a, CAST(r.e + CAST(a.age AS INT) AS TIMESTAMP) AS d FROM aged r, aged a WHERE r.age >= 365 AND a.age < 365
         UNION SELECT fiscal_quarter, -1, TIMESTAMP '2025-01-01' FROM aged),
v AS (SELECT c.fiscal_quarter AS fq, c.a, t.*, row_number() OVER (PARTITION BY c.fiscal_quarter, c.a, transaction_id ORDER BY ingested_at DESC) AS rn
      FROM cuts c JOIN fact_transactions t ON t.ingested_at < c.d AT TIME ZONE 'UTC'),
k AS (SELECT fq, a, count(*) AS lines, coalesce(sum(transaction_amount_local * fx_rate_to_usd * (1 - discount_pct / 100)), 0) AS usd FROM v
      WHERE rn = 1 AND fiscal_quarter = fq AND customer_id IS NOT NULL AND transaction_amount_local IS NOT NULL AND fx_rate_to_usd IS NOT NULL GROUP BY 1, 2),
final AS (SELECT aged.*, k.usd FROM aged JOIN k ON k.fq = aged.fiscal_quarter AND k.a = -1),
share AS (SELECT k.a, sum(k.usd) / (SELECT sum(usd) FROM final WHERE age >= 365) AS s FROM k JOIN final f ON f.fiscal_quarter = k.fq AND f.age >= 365 WHERE k.a >= 0 GROUP BY 1)
SELECT fiscal_quarter, CAST(age AS INT) AS age_days, usd AS known_usd, CASE WHEN age >= 365 THEN 1.0 ELSE nullif(s, 0) END AS arrived_share,
       usd / CASE WHEN age >= 365 THEN 1.0 ELSE nullif(s, 0) END AS expected_usd
FROM final LEFT JOIN share ON share.a = final.age"""
