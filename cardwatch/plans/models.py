"""Model jobs: train and register, score weekly batches, score by key, drifted batch, gate, backtest.

The registry tables given with the data (``model_versions``, ``alias_events``, ``model_trees``) name the
champion and hold its trees; all scoring uses them.  Versions trained here are kept in the workspace's
``registry`` (``sources.model_store``) and numbered after the largest version found in either.  Alias
moves that the gate makes are kept there too; scoring follows them where it is told to.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import features as fe
from cardwatch.operators import ranking as rk
from cardwatch.operators import split as sp
from cardwatch.operators import transactions as tx
from cardwatch.operators.asof import asof_join
from cardwatch.operators.models import GBT_PARAMS, score, train_classifier, train_classifiers
from cardwatch.operators.tree_scores import score_with_trees, version_trees
from cardwatch.plans.common import load, workspace
from cardwatch.plans.evaluation import record_decision
from cardwatch.plans.features import label_rows
from cardwatch.session import cut_lineage
from cardwatch.sources import synth
from cardwatch.sources.model_store import ModelStore
from cardwatch.sources.results import append_evaluations, read_predictions, write_predictions
from cardwatch.sources.tables import replace_table

MODEL_NAME = "txn_risk"
MARGIN = 0.005

PREDICTION_COLUMNS = ["transaction_id", "customer_id", "event_ts", "fraud_probability", "is_fraud", "amount",
                      "amount_zscore", "txn_count_1h", "txn_count_24h", "amount_sum_24h", "merchant_category",
                      "channel", "is_night", "batch"]


def store_for(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> ModelStore:
    return ModelStore(spark, os.path.join(workspace(spark, data_dir, out_dir), "registry"))


def labelled_inputs(raw: DataFrame) -> DataFrame:
    """Point-in-time model inputs and label of each labelled transaction, with its id and time."""
    features = fe.feature_table(raw)
    inputs = fe.MODEL_INPUTS
    matched = asof_join(label_rows(raw),
                        features.select("transaction_id", F.col("event_ts").alias("feature_ts"), *inputs),
                        ["transaction_id"], "event_ts", "feature_ts", inputs)
    return matched.select("transaction_id", "event_ts", *inputs, "is_fraud")


def training_rows(raw: DataFrame, fraction: float = 0.8) -> DataFrame:
    """Labelled model inputs, stored, with a train/holdout split by time."""
    return sp.time_split(labelled_inputs(raw), fraction)


def holdout_metrics(scored: DataFrame) -> dict:
    """Rows, positives, average precision, ROC-AUC and best F2 threshold of scored holdout rows."""
    scored = scored.select(F.col("fraud_probability").alias("score"), F.col("is_fraud").alias("label"))
    row = rk.ranking_metrics(scored.withColumn("_all", F.lit(1)), ["_all"]).first()
    if row is None:
        return {"rows": 0, "positives": 0, "pr_auc": None, "roc_auc": None, "best_threshold": None}
    return {k: row[k] for k in ["rows", "positives", "pr_auc", "roc_auc", "best_threshold"]}


def next_version(spark: SparkSession, data_dir: str, store: ModelStore, model_name: str) -> int:
    """One more than the largest version of ``model_name`` in the given registry and the store."""
    given = load(spark, data_dir, "model_versions").unionByName(store.versions())
    top = given.where(F.col("model_name") == model_name).agg(F.max("version")).first()[0]
    return int(top or 0) + 1


def _given_version(spark: SparkSession, data_dir: str, model_name: str) -> int:
    top = load(spark, data_dir, "model_versions").where(F.col("model_name") == model_name) \
        .agg(F.max("version")).first()[0]
    return int(top or 0) + 1


def model_train_register(spark: SparkSession, data_dir: str, model_name: str = MODEL_NAME,
                         params: dict | None = None, out_dir: str | None = None) -> DataFrame:
    """Train on the older 80% of labelled rows, evaluate on the rest, save and register the version.

    The champion alias is set only when the model had none before.
    """
    store = store_for(spark, data_dir, out_dir)
    rows = training_rows(load(spark, data_dir, "card_txns"))
    train, holdout = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "holdout")
    p = {**GBT_PARAMS, **(params or {})}
    model = train_classifier(train, params=p)
    m = holdout_metrics(score(model, holdout))
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.max("event_ts").alias("until"),
                      F.count_if(F.col("is_fraud") == 0).alias("neg"),
                      F.count_if(F.col("is_fraud") == 1).alias("pos")).first()
    version = _given_version(spark, data_dir, model_name)
    events = load(spark, data_dir, "alias_events").unionByName(store.aliases())
    had_champion = events.where((F.col("model_name") == model_name) & (F.col("alias") == "champion")) \
        .limit(1).count() > 0
    p["scale_pos_weight"] = stats["neg"] / max(stats["pos"], 1)
    store.save(model, model_name, version, p, m, stats["until"], fe.MODEL_INPUTS, "train", uuid.uuid4().hex)
    if not had_champion:
        store.set_alias(model_name, "champion", version, "train_job")
    row = [(model_name, version, stats["until"], int(stats["n"]), int(m["rows"]), int(m["positives"]),
            m["pr_auc"], m["roc_auc"], m["best_threshold"], not had_champion)]
    schema = ("model_name string, version long, trained_until timestamp, train_rows long, holdout_rows long, "
              "holdout_positives long, pr_auc double, roc_auc double, best_threshold double, promoted boolean")
    return spark.createDataFrame(row, schema)


def champion(spark: SparkSession, data_dir: str, model_name: str = MODEL_NAME,
             out_dir: str | None = None, own_moves: bool = False) -> tuple[int, str | None]:
    """The version the champion alias points to, and its training run if the model was trained here.

    The given log of alias moves decides.  With ``own_moves``, the moves that
    gate runs left in the workspace's registry count as well.
    """
    events = load(spark, data_dir, "alias_events").withColumn("run_id", F.lit(None).cast("string"))
    if own_moves:
        events = events.unionByName(store_for(spark, data_dir, out_dir).alias_runs())
    last = events.where((F.col("model_name") == model_name) & (F.col("alias") == "champion")).agg(
        F.max(F.struct("set_at", "version", "run_id"))).first()[0]
    if last is None:
        raise ValueError(f"{model_name} has no champion")
    return int(last["version"]), last["run_id"]


def champion_version(spark: SparkSession, data_dir: str, model_name: str = MODEL_NAME,
                     out_dir: str | None = None, own_moves: bool = False) -> int:
    """The version the champion alias points to (see ``champion``)."""
    return champion(spark, data_dir, model_name, out_dir, own_moves)[0]


def version_scorer(spark: SparkSession, data_dir: str, version: int, model_name: str = MODEL_NAME,
                   out_dir: str | None = None, run_id: str | None = None) -> Callable[[DataFrame], DataFrame]:
    """A function that adds the version's ``fraud_probability`` to feature rows.

    With a ``run_id`` it applies the model that this training run saved.  Otherwise
    it applies the version's registered trees, or the last model saved as this version.
    """
    trees = version_trees(load(spark, data_dir, "model_trees"), model_name, version) if run_id is None else None
    if trees:
        return lambda rows: score_with_trees(rows, trees)
    model = store_for(spark, data_dir, out_dir).load(model_name, version, run_id)
    return lambda rows: score(model, rows)


def champion_scorer(spark: SparkSession, data_dir: str, model_name: str = MODEL_NAME, out_dir: str | None = None,
                    own_moves: bool = False) -> Callable[[DataFrame], DataFrame]:
    """The scoring function of the current champion."""
    version, run_id = champion(spark, data_dir, model_name, out_dir, own_moves)
    return version_scorer(spark, data_dir, version, model_name, out_dir, run_id)


def scored_transactions(raw: DataFrame, scorer: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Features, fraud probability and week batch of every distinct timed transaction."""
    feats = tx.with_week_batch(fe.lookback_features(raw), tx.first_event_time(raw))
    return scorer(feats).select(*PREDICTION_COLUMNS)


def weekly_batch_scoring(spark: SparkSession, data_dir: str, model_name: str = MODEL_NAME,
                         out_dir: str | None = None, own_moves: bool = False) -> DataFrame:
    """Score every transaction with the champion and put the rows into the predictions table, in place of the last run's.

    The row count and mean probability of each batch are written beside it as ``batch_report``.
    """
    root = workspace(spark, data_dir, out_dir)
    version, run_id = champion(spark, data_dir, model_name, out_dir, own_moves)
    scorer = version_scorer(spark, data_dir, version, model_name, out_dir, run_id)
    run = f"weekly {model_name}"
    scored = scored_transactions(load(spark, data_dir, "card_txns"), scorer)
    write_predictions(scored.withColumn("model_version", F.lit(version)), root, run)
    written = read_predictions(spark, root).where(F.col("run") == run).select(*PREDICTION_COLUMNS)
    replace_table(batch_report(written), os.path.join(root, "batch_report"))
    return written


def batch_report(predictions: DataFrame) -> DataFrame:
    """Row count and mean probability per batch of a predictions table."""
    return predictions.groupBy("batch").agg(F.count(F.lit(1)).alias("n"),
                                            F.avg("fraud_probability").alias("avg_p")).orderBy("batch")


def score_by_key(spark: SparkSession, data_dir: str, model_name: str = MODEL_NAME,
                 out_dir: str | None = None) -> DataFrame:
    """Score rows holding only (transaction_id, event_ts) by fetching their features point-in-time."""
    scorer = champion_scorer(spark, data_dir, model_name, out_dir)
    raw = load(spark, data_dir, "card_txns")
    keys = tx.timed_transactions(raw).select("transaction_id", "event_ts")
    features = fe.feature_table(raw).select("transaction_id", F.col("event_ts").alias("feature_ts"),
                                            *fe.MODEL_INPUTS)
    matched = asof_join(keys, features, ["transaction_id"], "event_ts", "feature_ts", fe.MODEL_INPUTS)
    found = matched.where(F.col("feature_ts").isNotNull())
    missing = matched.where(F.col("feature_ts").isNull()).select(
        "transaction_id", "event_ts", F.lit(None).cast("double").alias("fraud_probability"))
    return scorer(found).select("transaction_id", "event_ts", "fraud_probability").unionByName(missing)


def drifted_batch_append(spark: SparkSession, data_dir: str, days: int = 14, drift: float = 0.6,
                         seed: int = 7, model_name: str = MODEL_NAME, out_dir: str | None = None) -> DataFrame:
    """Generate a drifted batch from the feed's customer profiles, score it, append it as ``drifted``.

    The batch starts the day after the feed's last event and takes ids above
    the feed's largest, so it never collides with real rows.  A rerun replaces
    the batch.  Returns its rows.
    """
    root = workspace(spark, data_dir, out_dir)
    version, run_id = champion(spark, data_dir, model_name, out_dir)
    scorer = version_scorer(spark, data_dir, version, model_name, out_dir, run_id)
    raw = load(spark, data_dir, "card_txns")
    bounds = raw.agg(F.date_add(F.to_date(F.max("event_ts")), 1).alias("next_day"), F.max("transaction_id").alias("top")).first()
    batch = synth.generate(synth.customer_profiles(raw), days, dt.datetime.combine(bounds["next_day"], dt.time()),
                           drift=drift, seed=seed, id_offset=int(bounds["top"]) + 1)
    scored = scorer(fe.lookback_features(batch)).withColumn("batch", F.lit("drifted")).select(*PREDICTION_COLUMNS)
    write_predictions(scored.withColumn("model_version", F.lit(version)), root, f"drifted {model_name}")
    return read_predictions(spark, root).where(F.col("run") == f"drifted {model_name}").select(*PREDICTION_COLUMNS)


def promotion_gate_run(spark: SparkSession, data_dir: str, model_name: str = MODEL_NAME,
                       margin: float = MARGIN, params: dict | None = None,
                       out_dir: str | None = None, own_moves: bool = False) -> DataFrame:
    """Train a challenger on older rows, score it and the champion on the same holdout, promote on margin.

    The challenger is registered as a new version either way; the champion
    alias moves only when it wins.  Both holdout results go to the registry.
    """
    store = store_for(spark, data_dir, out_dir)
    champ_version, champ_run = champion(spark, data_dir, model_name, out_dir, own_moves)
    incumbent = version_scorer(spark, data_dir, champ_version, model_name, out_dir, champ_run)
    rows = training_rows(load(spark, data_dir, "card_txns"))
    train, holdout = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "holdout")
    p = {**GBT_PARAMS, **(params or {})}
    challenger = train_classifier(train, params=p)
    cm, nm = holdout_metrics(incumbent(holdout)), holdout_metrics(score(challenger, holdout))
    promoted = (cm["pr_auc"] is not None and nm["pr_auc"] is not None and nm["pr_auc"] > cm["pr_auc"] + margin)
    version = next_version(spark, data_dir, store, model_name)
    until = train.agg(F.max("event_ts")).first()[0]
    store.save(challenger, model_name, version, p, {**nm, "incumbent_pr_auc": cm["pr_auc"]}, until,
               fe.MODEL_INPUTS, "gate", uuid.uuid4().hex)
    store.set_alias(model_name, "challenger", version, "gate_job")
    if promoted:
        store.set_alias(model_name, "champion", version, "gate_job")
    gain = None if cm["pr_auc"] is None or nm["pr_auc"] is None else nm["pr_auc"] - cm["pr_auc"]
    row = [(int(champ_version), int(nm["rows"]), int(nm["positives"]), cm["pr_auc"], nm["pr_auc"], margin, gain,
            bool(promoted))]
    schema = ("champion_version long, holdout_rows long, holdout_positives long, champion_pr_auc double, "
              "challenger_pr_auc double, margin double, gain double, promoted boolean")
    decision = spark.createDataFrame(row, schema)
    record_decision(decision.withColumn("challenger_version", F.lit(version)), workspace(spark, data_dir, out_dir), model_name)
    return decision


def walk_forward_backtest(spark: SparkSession, data_dir: str, first_test: int = 2, params: dict | None = None) -> DataFrame:
    """Retrain on all earlier weeks and test on each week from ``week_02`` on.

    Each week's training rows contain those of the week before, so the models
    of all weeks are trained at once; each sees only rows of earlier weeks.
    """
    raw = load(spark, data_dir, "card_txns")
    rows = cut_lineage(tx.with_week_batch(labelled_inputs(raw), tx.first_event_time(raw))
                       .withColumn("_week", F.substring_index("batch", "_", -1).cast("int")))
    sizes = {r["_week"]: r["n"] for r in rows.groupBy("_week").agg(F.count(F.lit(1)).alias("n")).orderBy("_week").collect()}
    tests = [w for w in sizes if w is not None and w >= first_test]
    schema = "batch string, train_rows long, test_rows long, test_positives long, pr_auc double"
    if not tests:
        return spark.createDataFrame([], schema)
    first = F.lit(0)
    for number, week in enumerate(tests[:-1], 1):
        first = F.when(F.col("_week") >= week, number).otherwise(first)
    trained = train_classifiers(rows.where(F.col("_week") < tests[-1]), first, len(tests), params=params)
    scored = reduce(DataFrame.unionByName, [score(model, rows.where(F.col("_week") == week)) for week, model in zip(tests, trained)])
    metrics = rk.ranking_metrics(scored.select("_week", F.col("fraud_probability").alias("score"), F.col("is_fraud").alias("label")), ["_week"])
    found = {r["_week"]: r for r in metrics.collect()}
    return spark.createDataFrame([
        (f"week_{w:02d}", sum(n for week, n in sizes.items() if week is not None and week < w), int(found[w]["rows"]), int(found[w]["positives"]),
         found[w]["pr_auc"] if found[w]["positives"] else None) for w in tests], schema)


def registry_reevaluation(spark: SparkSession, data_dir: str, model_name: str = MODEL_NAME,
                          out_dir: str | None = None) -> DataFrame:
    """Score one recent holdout with every registered version of a model.

    The holdout is the newest fifth of the labelled rows, after the last
    training cut-off of any version.  The rows join the evaluations table;
    thresholds of versions registered without one go to ``version_thresholds``.
    """
    root = workspace(spark, data_dir, out_dir)
    registered = load(spark, data_dir, "model_versions").where(F.col("model_name") == model_name).select(
        "version", "trained_until", F.col("metrics.best_threshold").isNull().alias("lacks_threshold")).dropDuplicates(["version"])
    versions = registered.collect()
    current = champion_version(spark, data_dir, model_name)
    labelled = fe.lookback_features(load(spark, data_dir, "card_txns")).where(F.col("is_fraud").isNotNull())
    seen_until = registered.select(F.max("trained_until")).scalar()
    holdout = cut_lineage(sp.time_split(labelled).where(
        (F.col("split") == "holdout") & (seen_until.isNull() | (F.col("event_ts") > seen_until))))
    scored = [version_scorer(spark, data_dir, v["version"], model_name, out_dir)(holdout).select(
        F.lit(v["version"]).alias("version"), F.col("fraud_probability").alias("score"), F.col("is_fraud").alias("label"))
        for v in versions]
    metrics = rk.ranking_metrics(reduce(DataFrame.unionByName, scored), ["version"])
    size = holdout.agg(F.count(F.lit(1)).alias("holdout_rows"), F.count_if(F.col("is_fraud") == 1).alias("holdout_positives"))
    result = registered.join(metrics, "version", "left").join(F.broadcast(size)).select(
        "version", (F.col("version") == current).alias("is_champion"), "holdout_rows", "holdout_positives",
        "pr_auc", "roc_auc", "best_threshold", "lacks_threshold")
    result = cut_lineage(result)
    thresholds = result.where("lacks_threshold").select(F.lit(model_name).alias("model_name"), "version", "best_threshold")
    replace_table(thresholds, os.path.join(root, "version_thresholds"))
    result = result.drop("lacks_threshold")
    append_evaluations(result.select(F.lit(model_name).alias("model_name"), F.col("version").alias("model_version"), F.col("holdout_rows").alias("rows"),
                                     F.col("holdout_positives").alias("positives"), "pr_auc", "roc_auc", "best_threshold"), root, "reevaluation")
    return result
