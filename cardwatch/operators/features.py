"""Per-customer look-back features that never see the present or the future.

For a transaction at time ``t`` the window of length ``d`` holds the same
customer's transactions with event time in ``[t - d, t)``: a row exactly
``d`` earlier counts, rows at ``t`` (the row itself and same-instant peers)
do not.

A window is the running total before ``t`` less the running total before
``t - d``, which takes linear time however many rows it holds.  A customer's
history is cut into weeks.  Each week also gets the rows of the week before,
so a task needs two weeks of one customer at most, and the rows are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.columns import DAY_US, HOUR_US, WEEK_US, is_night, micros

MODEL_INPUTS = ["amount", "amount_zscore", "txn_count_1h", "txn_count_24h",
                "amount_sum_24h", "merchant_category", "channel", "is_night"]
NUMERIC_INPUTS = ["amount", "amount_zscore", "txn_count_1h", "txn_count_24h", "amount_sum_24h"]
CATEGORICAL_INPUTS = ["merchant_category", "channel"]

FEATURE_COLUMNS = ["transaction_id", "customer_id", "event_ts", "amount", "amount_zscore",
                   "txn_count_1h", "txn_count_24h", "amount_sum_24h", "merchant_category",
                   "channel", "is_night"]

# Amounts are summed exactly, to a millionth of a currency unit.
AMOUNT_DECIMAL = "decimal(19,6)"


def _without_copies(rows: DataFrame, slice_keys: list[str]) -> DataFrame:
    """Drop re-sent copies, which are neighbours in time and id order."""
    order = Window.partitionBy(*slice_keys).orderBy("_t", "transaction_id")
    before = F.lag("transaction_id").over(order)
    return rows.withColumn("_copy", F.coalesce(before == F.col("transaction_id"), F.lit(False))).where(~F.col("_copy")).drop("_copy")


def _totals_in_weeks(rows: DataFrame, dedupe: bool) -> DataFrame:
    """Add the counts, sums and moments of each row's windows."""
    week = F.floor(F.col("_t") / F.lit(WEEK_US))
    slice_keys = ["customer_id", "_slice"]
    rows = rows.withColumn("_slice", F.explode(F.array(week, week + 1)))
    if dedupe:
        rows = _without_copies(rows, slice_keys)
    amount = F.col("amount").cast(AMOUNT_DECIMAL)
    measures = {"rows": F.lit(1), "values": F.when(amount.isNotNull(), 1).otherwise(0), "sum": amount, "squares": amount * amount}
    in_time = Window.partitionBy(*slice_keys).orderBy("_t")

    def within(measure: str, length: int) -> Column:
        def before(gap: int) -> Column:
            return F.coalesce(F.sum(measures[measure]).over(in_time.rangeBetween(Window.unboundedPreceding, -gap - 1)), F.lit(0))
        return before(0) - before(length)

    totals = rows.select(
        "*", within("rows", HOUR_US).alias("txn_count_1h"), within("rows", DAY_US).alias("txn_count_24h"),
        within("rows", WEEK_US).alias("txn_count_7d"),
        within("sum", DAY_US).cast("double").alias("amount_sum_24h"),
        within("values", WEEK_US).alias("_n"), within("sum", WEEK_US).alias("_s"), within("squares", WEEK_US).alias("_q"))
    n, s, q = F.col("_n"), F.col("_s"), F.col("_q")
    # Decimal products keep six places.  That suits large amounts that differ by a cent; small ones need doubles.
    small = n * q.cast("double") - s.cast("double") * s.cast("double")
    spread = F.when(q < 1_000_000, small).otherwise((n * q - s * s).cast("double"))
    return totals.where(F.col("_slice") == week).select(
        *[c for c in totals.columns if c not in ("_slice", "_n", "_s", "_q")],
        F.when(n > 0, F.col("_s").cast("double") / n).alias("amount_mean_7d"),
        F.when(n > 1, F.sqrt(F.greatest(spread, F.lit(0.0)) / (n * (n - 1)))).otherwise(F.lit(1.0)).alias("amount_std_7d"))


def lookback_features(txns: DataFrame, dedupe: bool = True) -> DataFrame:
    """Look-back features of every transaction with an event time.

    Output columns (in order): ``transaction_id, customer_id, event_ts,
    amount, amount_zscore, txn_count_1h, txn_count_24h, amount_sum_24h,
    merchant_category, channel, is_night`` plus ``amount_mean_7d``,
    ``amount_std_7d`` and ``txn_count_7d``, and every other input column unchanged.

    * counts include rows with a null amount; sums and moments use non-null amounts;
    * ``amount_sum_24h`` is 0 for an empty window;
    * ``amount_std_7d`` is the sample deviation, 1.0 below two values;
    * ``amount_zscore = (amount - mean) / max(std, 1)``, 0 when amount or mean is null;
    * null ``customer_id`` rows form one customer.
    """
    extra = [c for c in txns.columns if c not in FEATURE_COLUMNS]
    rows = txns.where(F.col("event_ts").isNotNull()).withColumn("_t", micros("event_ts"))
    out = _totals_in_weeks(rows, dedupe)
    zscore = F.coalesce((F.col("amount") - F.col("amount_mean_7d"))
                        / F.greatest(F.col("amount_std_7d"), F.lit(1.0)), F.lit(0.0))
    out = out.withColumn("amount_zscore", zscore).withColumn("is_night", is_night("event_ts"))
    return out.select(*FEATURE_COLUMNS, "amount_mean_7d", "amount_std_7d", "txn_count_7d", *extra)


def feature_table(txns: DataFrame, **kwargs) -> DataFrame:
    """The published feature table: keys, time, the eight model inputs."""
    return lookback_features(txns, **kwargs).select(*FEATURE_COLUMNS)


# DuckDB statement computing the feature table from ``card_txns`` (one row per distinct
# transaction with an event time); used by the tests as an independent check.
FEATURE_TABLE_SQL = """
WITH t AS (
  SELECT DISTINCT ON (transaction_id) *, epoch_us(event_ts) AS us
  FROM card_txns WHERE event_ts IS NOT NULL
),
w AS (
  SELECT *,
    count(*) OVER (PARTITION BY customer_id ORDER BY us
                   RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING) AS c1,
    count(*) OVER (PARTITION BY customer_id ORDER BY us
                   RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING) AS c24,
    sum(amount) OVER (PARTITION BY customer_id ORDER BY us
                   RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING) AS s24,
    avg(amount) OVER (PARTITION BY customer_id ORDER BY us
                   RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING) AS m7,
    stddev_samp(amount) OVER (PARTITION BY customer_id ORDER BY us
                   RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING) AS s7
  FROM t
)
SELECT transaction_id, customer_id, event_ts, amount,
  coalesce((amount - m7) / greatest(coalesce(s7, 1.0), 1.0), 0.0) AS amount_zscore,
  c1 AS txn_count_1h, c24 AS txn_count_24h, coalesce(s24, 0.0) AS amount_sum_24h,
  merchant_category, channel, CAST(hour(event_ts) < 6 AS INTEGER) AS is_night
FROM w
"""

AMOUNT_MEAN_7D_SQL = """
WITH t AS (
  SELECT DISTINCT ON (transaction_id) *, epoch_us(event_ts) AS us
  FROM card_txns WHERE event_ts IS NOT NULL
)
SELECT transaction_id,
  avg(amount) OVER (PARTITION BY customer_id ORDER BY us
                    RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING) AS amount_mean_7d
FROM t
"""

AMOUNT_STD_7D_SQL = """
WITH t AS (
  SELECT DISTINCT ON (transaction_id) *, epoch_us(event_ts) AS us
  FROM card_txns WHERE event_ts IS NOT NULL
)
SELECT transaction_id,
  coalesce(stddev_samp(amount) OVER (PARTITION BY customer_id ORDER BY us
                    RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING), 1.0) AS amount_std_7d
FROM t
"""
