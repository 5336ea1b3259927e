"""Selections from the score log: the served score of a transaction and each version's score.

A scoring run can write a transaction more than once (reruns, late rows,
shadow versions).  The *served* score is the transaction's first row:
earliest ``scored_at``, then lowest version, then the smallest non-null
probability.  A version's score of a transaction is that version's earliest
row, ties going to the smallest non-null probability.  Both are partial
aggregates keyed by ``transaction_id``; the score log and the transactions are
each shuffled once, on that key, and joined without another exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.transactions import (distinct_transactions, first_event_time,
                                              with_week_batch)


# So many rows, at most, go to one task where the number of tasks follows the size of the tables.
ROWS_PER_TASK = 1_000_000


def by_transaction(df: DataFrame, key: str = "transaction_id", tasks: int | None = None) -> DataFrame:
    """Hash-partition on the transaction key so later aggregates and joins on it reuse the exchange."""
    return df.repartition(tasks, key) if tasks else df.repartition(key)


def tasks_for(*tables: DataFrame) -> int | None:
    """How many tasks the rows of ``tables`` need together; None if the session's shuffle partitions are enough."""
    needed = -(-sum(t.count() for t in tables) // ROWS_PER_TASK)
    return needed if needed > int(tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def served_scores(score_log: DataFrame) -> DataFrame:
    """One row per scored transaction: the served row's version, time and probability, and row count."""
    first = F.min(F.struct(
        F.col("scored_at"), F.col("model_version"),
        F.col("fraud_probability").isNull().alias("_p_null"), F.col("fraud_probability"),
        F.col("model_name")))
    return (by_transaction(score_log).groupBy("transaction_id")
            .agg(first.alias("_s"), F.count(F.lit(1)).alias("score_rows"))
            .select("transaction_id", F.col("_s.model_name").alias("model_name"),
                    F.col("_s.model_version").alias("model_version"),
                    F.col("_s.scored_at").alias("scored_at"),
                    F.col("_s.fraud_probability").alias("fraud_probability"), "score_rows"))


def version_scores(score_log: DataFrame, keys: tuple[str, ...] = ("model_version",)) -> DataFrame:
    """Each version's earliest score of each transaction: ``transaction_id, *keys, scored_at, score``."""
    first = F.min(F.struct(F.col("scored_at"),
                           F.col("fraud_probability").isNull().alias("_p_null"),
                           F.col("fraud_probability")))
    return (by_transaction(score_log).groupBy("transaction_id", *keys).agg(first.alias("_s"))
            .select("transaction_id", *keys, F.col("_s.scored_at").alias("scored_at"),
                    F.col("_s.fraud_probability").alias("score")))


def labels(raw_txns: DataFrame) -> DataFrame:
    """``transaction_id, is_fraud`` of every distinct transaction whose label has arrived."""
    txns = distinct_transactions(by_transaction(raw_txns.select("transaction_id", "is_fraud")))
    return txns.where(F.col("is_fraud").isNotNull())


def labelled_pairs(score_log: DataFrame, raw_txns: DataFrame,
                   keys: tuple[str, ...] = ("model_version",)) -> DataFrame:
    """Labelled (transaction, version) pairs with a non-null score: ``*keys, transaction_id, score, label``."""
    scores = version_scores(score_log, keys).where(F.col("score").isNotNull())
    return scores.join(labels(raw_txns), "transaction_id").select(
        *keys, "transaction_id", "score", F.col("is_fraud").alias("label"))


def served_transactions(score_log: DataFrame, raw_txns: DataFrame) -> DataFrame:
    """Distinct timed transactions with their week batch joined to their served score row.

    Columns: the card_txns columns, ``batch``, ``model_name``, ``model_version``,
    ``scored_at``, ``fraud_probability`` and ``score_rows``; transactions without
    any score row are kept with nulls there.
    """
    txns = distinct_transactions(by_transaction(raw_txns.where(F.col("event_ts").isNotNull())))
    txns = with_week_batch(txns, first_event_time(raw_txns))
    return txns.join(served_scores(score_log), "transaction_id", "left")


def served_scores_report(score_log: DataFrame, raw_txns: DataFrame) -> DataFrame:
    """One served score per scored transaction, with its batch, version, time and row count."""
    served = served_transactions(score_log, raw_txns).where(F.col("score_rows").isNotNull())
    return served.select("transaction_id", "event_ts", "batch", "model_version", "scored_at",
                         "fraud_probability", F.col("score_rows").cast("long"), "is_fraud")


def batch_summary(score_log: DataFrame, raw_txns: DataFrame) -> DataFrame:
    """Per weekly batch: transactions with a non-null served score and their mean score."""
    served = served_transactions(score_log, raw_txns).where(F.col("fraud_probability").isNotNull())
    return served.groupBy("batch").agg(F.count(F.lit(1)).alias("n"),
                                       F.avg("fraud_probability").alias("avg_p"))


def score_coverage_by_week(score_log: DataFrame, raw_txns: DataFrame) -> DataFrame:
    """Per weekly batch: transactions, unscored, scored only with nulls, rescored, worst delay.

    A task holds the counts of its transactions, so larger tables get more tasks.
    """
    tasks = tasks_for(score_log, raw_txns)
    per_version = (by_transaction(score_log, tasks=tasks).groupBy("transaction_id", "model_version")
                   .agg(F.count(F.lit(1)).alias("_rows"),
                        F.count("fraud_probability").alias("_non_null"),
                        F.min("scored_at").alias("_first")))
    per_txn = per_version.groupBy("transaction_id").agg(
        F.sum("_non_null").alias("_non_null"), F.max("_rows").alias("_max_rows"),
        F.min("_first").alias("_first"))
    txns = distinct_transactions(by_transaction(raw_txns.where(F.col("event_ts").isNotNull()), tasks=tasks))
    txns = with_week_batch(txns, first_event_time(raw_txns))
    joined = txns.join(per_txn, "transaction_id", "left")
    delay_h = (F.unix_micros("_first") - F.unix_micros("event_ts")) / F.lit(3_600_000_000.0)
    return joined.groupBy("batch").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("_max_rows").isNull()).alias("unscored"),
        F.count_if(F.col("_non_null") == 0).alias("null_scored"),
        F.count_if(F.col("_max_rows") >= 2).alias("rescored"),
        F.max(delay_h).alias("max_delay_hours"))
