"""Column expressions shared by the jobs. All stay JVM-side (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- revenue

def net_revenue(amount="transaction_amount_local", fx="fx_rate_to_usd",
                discount="discount_pct") -> Column:
    """Net USD revenue of a line: amount * fx rate * (1 - discount / 100).

    A null discount makes the line's revenue null, so it adds nothing to sums.
    """
    return col_(amount) * col_(fx) * (F.lit(1.0) - col_(discount) / F.lit(100.0))


def sum_or_zero(c) -> Column:
    """Sum of the non-null values, 0 when every value is null."""
    return F.coalesce(F.sum(col_(c)), F.lit(0.0))


# ---------------------------------------------------------------- quarter labels

def label_year(label="fiscal_quarter") -> Column:
    """Integer of the label's last four characters, null unless all four are digits."""
    s = F.substring(col_(label), -4, 4)
    return F.when(s.rlike("^[0-9]{4}$"), s.cast("int"))


def label_quarter(label="fiscal_quarter") -> Column:
    """Integer of the label's second character, null unless it is a digit."""
    s = F.substring(col_(label), 2, 1)
    return F.when(s.rlike("^[0-9]$"), s.cast("int"))


def label_well_formed(label="fiscal_quarter") -> Column:
    """True for exactly 'Q', a digit 1-4, '-', four digits; false otherwise (null stays null)."""
    return col_(label).rlike("^Q[1-4]-[0-9]{4}$")


def label_contains_any(label, needles) -> Column:
    """Unanchored match of any needle; a null label never matches."""
    cond = F.lit(False)
    for n in needles:
        cond = cond | F.coalesce(F.instr(col_(label), str(n)) > 0, F.lit(False))
    return cond


# ---------------------------------------------------------------- text

WHITE_SPACE = " \t\n\r\f\v"


def trimmed(c) -> Column:
    """Text without white space of any kind at either end."""
    return F.btrim(col_(c), F.lit(WHITE_SPACE))


def tidy_title(c) -> Column:
    """Trim, then title-case where any non-letter starts a new word.

    ' GOLD ' -> 'Gold', 'month-to-month' -> 'Month-To-Month', '2year x' -> '2Year X'.
    """
    lowered = F.lower(trimmed(c))

    def title(word):
        return F.concat(F.upper(F.substring(word, 1, 1)), F.substring(word, 2, 1 << 30))
    # Most texts are a single word, which takes no arrays.
    words = F.array_join(F.transform(F.split(lowered, r"(?<=\P{L})"), title), "")
    return F.when(lowered.rlike(r"(?s)\P{L}."), words).otherwise(title(lowered))


def norm_key(c) -> Column:
    """Trimmed, lower-cased text used for case- and space-insensitive matching."""
    return F.lower(trimmed(c))


# ---------------------------------------------------------------- codes

# Ordinal levels of the account tier, lowest first: Bronze 0 .. Platinum 3.
TIER_LEVELS = ("bronze", "silver", "gold", "platinum")
# Ordinal levels of price sensitivity and health score: Low 0, Medium 1, High 2.
LOW_MEDIUM_HIGH = ("low", "medium", "high")

# Display names of segments 0-3; any other segment id is shown as UNKNOWN_SEGMENT.
SEGMENT_NAMES = ("High-Value Loyalists", "At-Risk Customers",
                 "Price-Sensitive Customers", "Growth Potential (Upsell)")
UNKNOWN_SEGMENT = "Unknown Segment"


def ordinal_code(c, levels) -> Column:
    """Position of the trimmed, case-folded value in ``levels``; anything else (or null) is 0."""
    k = norm_key(c)
    expr = F.lit(0)
    for i in range(len(levels) - 1, -1, -1):
        expr = F.when(k == F.lit(levels[i]), F.lit(i)).otherwise(expr)
    return expr.cast("int")


def tier_code(c="account_tier") -> Column:
    return ordinal_code(c, TIER_LEVELS)


def segment_name(cluster="cluster") -> Column:
    m = F.create_map(*[x for i, n in enumerate(SEGMENT_NAMES) for x in (F.lit(i), F.lit(n))])
    return F.coalesce(F.try_element_at(m, col_(cluster).cast("int")), F.lit(UNKNOWN_SEGMENT))


def status_of(prediction="churn_prediction") -> Column:
    """'Active' for a 0 prediction, 'Churn' otherwise."""
    return F.when(col_(prediction) == 0, F.lit("Active")).otherwise(F.lit("Churn"))


# ---------------------------------------------------------------- arithmetic

def safe_div(a, b) -> Column:
    """a / b, null when b is 0 or null."""
    return F.try_divide(col_(a), col_(b))


def zero_if_null(c) -> Column:
    return F.coalesce(col_(c).cast("double"), F.lit(0.0))


def rule_churn(dau="daily_active_users", adoption="feature_adoption_pct",
               dau_threshold=20.0, adoption_threshold=30.0) -> Column:
    """1 if dau < threshold or adoption < threshold; a null never meets its condition."""
    hit = F.coalesce(col_(dau) < dau_threshold, F.lit(False)) | \
        F.coalesce(col_(adoption) < adoption_threshold, F.lit(False))
    return F.when(hit, F.lit(1)).otherwise(F.lit(0))


def adoption_score(adoption="feature_adoption_pct") -> Column:
    """Stand-in churn score: 1 - adoption / 100."""
    return F.lit(1.0) - col_(adoption) / F.lit(100.0)


# ---------------------------------------------------------------- calendar (UTC)

def utc_wall_clock(ts, spark) -> Column:
    """The timestamp shifted so that date functions, which work in the session time zone,
    return its UTC calendar fields (a no-op when the session time zone is UTC)."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    x = col_(ts)
    return x if tz in ("UTC", "Etc/UTC", "GMT", "Z", "+00:00") else F.to_utc_timestamp(x, tz)


def utc_date(ts, spark) -> Column:
    return F.to_date(utc_wall_clock(ts, spark))
