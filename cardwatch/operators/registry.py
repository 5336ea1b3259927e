"""Views of the model registry tables: current aliases, alias history and flattened versions.

``alias_events`` logs every move of an alias (``champion``, ``challenger``);
an event may be logged twice and a later event may move an alias back.
``model_versions`` holds one row per registered version with its training
parameters (JSON text) and logged holdout metrics (a struct).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def current_alias(events: DataFrame, alias: str = "champion") -> DataFrame:
    """Per model: the version of the latest event of ``alias`` (ties: highest version) and its time."""
    latest = events.where(F.col("alias") == alias).groupBy("model_name").agg(
        F.max(F.struct("set_at", "version")).alias("_e"))
    return latest.select("model_name", F.col("_e.version").alias("version"),
                         F.col("_e.set_at").alias("set_at"))


def champion_versions(events: DataFrame) -> DataFrame:
    """``model_name, version, set_at`` of every model's current champion."""
    return current_alias(events, "champion")


def champion_export(versions: DataFrame, events: DataFrame) -> DataFrame:
    """Each model's champion with its run, input order, decision threshold and time of promotion."""
    champ = champion_versions(events)
    v = versions.dropDuplicates(["model_name", "version"]).select(
        "model_name", "version", "run_id", "feature_order",
        F.col("metrics.best_threshold").alias("best_threshold"))
    return champ.join(v, ["model_name", "version"], "left").select(
        "model_name", "version", "run_id", "feature_order", "best_threshold",
        F.col("set_at").alias("champion_since"))


def alias_periods(events: DataFrame) -> DataFrame:
    """Periods each version held each alias, repeated holders merged.

    At one instant the highest version among that instant's events holds the
    alias; each distinct instant starts a period that ends at the next one.
    Consecutive periods with the same holder merge into one.
    """
    keys = ["model_name", "alias"]
    instants = events.groupBy(*keys, "set_at").agg(F.max("version").alias("version"))
    w = Window.partitionBy(*keys).orderBy("set_at")
    marked = (instants
              .withColumn("_next", F.lead("set_at").over(w))
              .withColumn("_new", F.coalesce(F.lag("version").over(w) != F.col("version"), F.lit(True))))
    runs = marked.withColumn("_run", F.sum(F.col("_new").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    merged = runs.groupBy(*keys, "_run").agg(
        F.first("version").alias("version"), F.min("set_at").alias("valid_from"),
        F.max(F.struct("set_at", "_next")).alias("_last"))
    return merged.select(*keys, "version", "valid_from", F.col("_last._next").alias("valid_to"))


def champion_periods(events: DataFrame) -> DataFrame:
    """Unmerged champion periods ``model_name, version, valid_from, valid_to`` for as-of lookups."""
    keys = ["model_name"]
    instants = events.where(F.col("alias") == "champion").groupBy(*keys, "set_at").agg(
        F.max("version").alias("version"))
    nxt = F.lead("set_at").over(Window.partitionBy(*keys).orderBy("set_at"))
    return instants.select(*keys, "version", F.col("set_at").alias("valid_from"), nxt.alias("valid_to"))


# A JSON number token.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _json_number(params: str, name: str, kind: str):
    """Member ``name`` of a JSON object text when its value is a number, else null."""
    raw = F.get_json_object(F.col(params), f"$.{name}")
    quoted = F.regexp_like(F.col(params), F.lit(f'"{name}"\\s*:\\s*"'))
    numeric = F.regexp_like(raw, F.lit(JSON_NUMBER)) & ~quoted
    value = F.when(numeric, raw.try_cast("double"))
    return value if kind == "double" else value.try_cast(kind)


def version_params(versions: DataFrame) -> DataFrame:
    """One row per registered version with parameters and logged metrics as columns."""
    return versions.select(
        "model_name", "version", "created_at", "origin",
        _json_number("params", "n_estimators", "long").alias("n_estimators"),
        _json_number("params", "learning_rate", "double").alias("learning_rate"),
        _json_number("params", "num_leaves", "long").alias("num_leaves"),
        _json_number("params", "scale_pos_weight", "double").alias("scale_pos_weight"),
        F.col("metrics.pr_auc").alias("pr_auc"), F.col("metrics.roc_auc").alias("roc_auc"),
        F.col("metrics.best_threshold").alias("best_threshold"),
        F.col("metrics.incumbent_pr_auc").alias("incumbent_pr_auc"),
        F.size("feature_order").cast(T.IntegerType()).alias("n_features"))
