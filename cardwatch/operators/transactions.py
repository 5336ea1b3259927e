"""Transaction-table operators: deduplication, weekly batches, summaries and feed-quality reports.

The feed re-sends records; copies of a transaction are identical rows, so a
transaction is identified by ``transaction_id`` alone.  Weekly batches are
Monday-based weeks counted from the week of the earliest event time; the
earliest time is a scalar subquery, computed once per plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.columns import (CANONICAL_CATEGORIES, HOUR_US, canonical_category,
                                         micros, safe_ratio, week_label)

TXN_COLUMNS = ["transaction_id", "event_ts", "customer_id", "amount", "merchant_category",
               "channel", "is_fraud", "received_at"]


def distinct_transactions(raw: DataFrame, key: str = "transaction_id") -> DataFrame:
    """One row per transaction; re-sent copies are identical, so any copy is the transaction."""
    return raw.dropDuplicates([key])


def timed_transactions(raw: DataFrame, ts: str = "event_ts") -> DataFrame:
    """Distinct transactions that carry an event time."""
    return distinct_transactions(raw.where(F.col(ts).isNotNull()))


def first_event_time(raw: DataFrame, ts: str = "event_ts") -> Column:
    """Earliest event time of the whole feed, as a scalar subquery column."""
    return raw.select(F.min(ts)).scalar()


def with_week_batch(df: DataFrame, first_ts: Column, ts: str = "event_ts",
                    out: str = "batch") -> DataFrame:
    """Add ``week_NN``: Monday-based weeks from the week of ``first_ts``; null time gives null."""
    return df.withColumn(out, F.when(F.col(ts).isNotNull(), week_label(F.col(ts), first_ts)))


def week_batches(raw: DataFrame, ts: str = "event_ts") -> DataFrame:
    """``transaction_id, batch`` for every distinct transaction with an event time."""
    txns = timed_transactions(raw, ts)
    return with_week_batch(txns, first_event_time(raw, ts), ts).select("transaction_id", "batch")


def label_spine(txns: DataFrame) -> DataFrame:
    """Keys, time and label only: the rows a training set is built on."""
    return txns.select("transaction_id", "event_ts", "is_fraud")


def _label_counts(label: str = "is_fraud") -> list[Column]:
    labelled = F.count(F.col(label))
    frauds = F.count_if(F.col(label) == 1)
    return [labelled.alias("labelled_rows"), frauds.alias("fraud_rows"),
            safe_ratio(frauds, labelled).alias("fraud_rate")]


def label_summary(raw: DataFrame) -> DataFrame:
    """Distinct transactions (any time, any label), labelled ones, frauds and the fraud rate."""
    txns = distinct_transactions(raw)
    return txns.agg(F.count(F.lit(1)).alias("rows"), *_label_counts())


def label_summary_by_week(raw: DataFrame) -> DataFrame:
    """Per weekly batch: transactions, labelled ones, frauds and fraud rate."""
    txns = with_week_batch(timed_transactions(raw), first_event_time(raw))
    return txns.groupBy("batch").agg(F.count(F.lit(1)).alias("rows"), *_label_counts())


def preview(raw: DataFrame, n: int = 5, ts: str = "event_ts", key: str = "transaction_id") -> DataFrame:
    """The first ``n`` distinct transactions by (event time, id), all columns unchanged.

    Copies of a transaction share a rank, so every task keeps the rows of its
    first ``n`` ranks and only those are brought together.
    """
    order = [F.col(ts).asc(), F.col(key).asc()]
    first = raw.where(F.col(ts).isNotNull()).withColumn("_rank", F.dense_rank().over(Window.orderBy(*order))).where(F.col("_rank") <= n)
    return first.dropDuplicates([key]).orderBy(*order).limit(n).select(*raw.columns)


def baseline_batch(batches: DataFrame, baseline: str | None = None) -> DataFrame:
    """How many batches exist, the baseline batch and its size.

    ``batches`` has one row per transaction with a ``batch`` column.  The
    baseline is the given label, else the lowest label starting with
    ``week_`` in code-point order, so an appended ``drifted`` batch never
    becomes the baseline.
    """
    sizes = batches.groupBy("batch").agg(F.count(F.lit(1)).alias("rows"))
    chosen = F.lit(baseline) if baseline is not None else \
        F.min(F.when(F.col("batch").startswith("week_"), F.col("batch")))
    summary = sizes.agg(F.count("batch").alias("n_batches"), chosen.alias("baseline_batch"))
    return (summary.join(sizes, summary["baseline_batch"] == sizes["batch"], "left")
            .select(F.col("n_batches").cast("long"), "baseline_batch",
                    F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("baseline_rows")))


def null_profile_by_week(raw: DataFrame) -> DataFrame:
    """Per weekly batch (null time forms batch null): transactions and nulls per field."""
    txns = with_week_batch(distinct_transactions(raw), first_event_time(raw))

    def nulls(c: str) -> Column:
        return F.count_if(F.col(c).isNull())

    return txns.groupBy("batch").agg(
        F.count(F.lit(1)).alias("transactions"),
        nulls("customer_id").alias("null_customer"), nulls("amount").alias("null_amount"),
        nulls("merchant_category").alias("null_category"), nulls("channel").alias("null_channel"),
        nulls("is_fraud").alias("null_label"))


def redelivery_report(raw: DataFrame) -> DataFrame:
    """Per weekly batch: feed rows, distinct transactions, extra copies and re-sent ids.

    Copies of a transaction are identical, so all of them fall in one batch;
    counting per (batch, id) first keeps the shuffle to one row per id.
    """
    rows = with_week_batch(raw, first_event_time(raw))
    per_id = rows.groupBy("batch", "transaction_id").agg(F.count(F.lit(1)).alias("copies"))
    return per_id.groupBy("batch").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("transactions"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("extra_copies"),
        F.count_if(F.col("copies") > 1).alias("repeated_ids"))


def late_arrival_profile(raw: DataFrame) -> DataFrame:
    """Per weekly batch: how long transactions took to reach the feed."""
    txns = with_week_batch(timed_transactions(raw), first_event_time(raw))
    delay = micros("received_at") - micros("event_ts")
    txns = txns.withColumn("_delay", delay)
    return txns.groupBy("batch").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("_delay") < HOUR_US).alias("within_1h"),
        F.count_if((F.col("_delay") >= HOUR_US) & (F.col("_delay") < 48 * HOUR_US)).alias("within_48h"),
        F.count_if(F.col("_delay") >= 48 * HOUR_US).alias("later"),
        (F.max("_delay") / F.lit(float(HOUR_US))).alias("max_delay_hours"))


def category_text_audit(raw: DataFrame) -> DataFrame:
    """Merchant category values that are not exactly canonical, their length, rows and likely meaning."""
    txns = distinct_transactions(raw.select("transaction_id", "merchant_category"))
    odd = txns.where(F.col("merchant_category").isNotNull()
                     & ~F.col("merchant_category").isin(CANONICAL_CATEGORIES))
    return odd.groupBy("merchant_category").agg(F.count(F.lit(1)).alias("rows")).select(
        "merchant_category", F.char_length("merchant_category").cast("int").alias("length"),
        "rows", canonical_category("merchant_category").alias("canonical"))


def fraud_rate_by_category_week(raw: DataFrame) -> DataFrame:
    """Fraud counts and rates per weekly batch and merchant category as stored (null is a group)."""
    txns = with_week_batch(timed_transactions(raw), first_event_time(raw))
    labelled = F.count("is_fraud")
    frauds = F.count_if(F.col("is_fraud") == 1)
    return txns.groupBy("batch", "merchant_category").agg(
        F.count(F.lit(1)).alias("rows"), labelled.alias("labelled"), frauds.alias("frauds"),
        safe_ratio(frauds, labelled).alias("fraud_rate"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"))


def top_customers(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with most transactions, their share, frauds and active span.

    Counting is a partial aggregate per customer; the top-k is taken without a
    global sort, and only ``k`` rows are ranked.
    """
    txns = distinct_transactions(raw).where(F.col("customer_id").isNotNull())
    per_customer = txns.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("is_fraud") == 1).alias("frauds"),
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"))
    total = per_customer.select(F.sum("transactions")).scalar()
    order = [F.col("transactions").desc(), F.col("customer_id").asc()]
    top = per_customer.orderBy(*order).limit(k)
    return top.select(
        "customer_id",
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "transactions", (F.col("transactions") / total).alias("share"),
        "frauds", "first_ts", "last_ts")
