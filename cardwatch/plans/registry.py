"""Registry reports: current champions (and their export), alias history, flattened versions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import registry as rg
from cardwatch.plans.common import load, workspace
from cardwatch.sources.tables import replace_table


def champion_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each model's champion with threshold and input order; its trees are exported for serving.

    ``<workspace>/export/trees`` holds the champions' trees and
    ``<workspace>/export/serving`` their thresholds and input orders as JSON.
    Both are replaced on every run.
    """
    report = rg.champion_export(load(spark, data_dir, "model_versions"), load(spark, data_dir, "alias_events"))
    root = os.path.join(workspace(spark, data_dir, out_dir), "export")
    trees = load(spark, data_dir, "model_trees").join(report.select("model_name", "version"), ["model_name", "version"])
    replace_table(trees, os.path.join(root, "trees"), ["model_name", "version"])
    report.select("model_name", "version", "best_threshold", "feature_order").write.mode("overwrite") \
        .option("ignoreNullFields", "false").json(os.path.join(root, "serving"))
    return report


CHAMPION_EXPORT_SQL = """
WITH c AS (SELECT model_name, arg_max(version, (set_at, version)) AS version, max(set_at) AS champion_since
           FROM alias_events WHERE alias = 'champion' GROUP BY model_name),
v AS (SELECT DISTINCT ON (model_name, version) model_name, version, run_id, feature_order,
             metrics.best_threshold AS best_threshold FROM model_versions)
SELECT c.model_name, c.version, v.run_id, v.feature_order, v.best_threshold, c.champion_since
FROM c LEFT JOIN v USING (model_name, version)
"""


def champion_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods during which each version held each alias."""
    return rg.alias_periods(load(spark, data_dir, "alias_events"))


CHAMPION_HISTORY_SQL = """
WITH i AS (SELECT model_name, alias, set_at, max(version) AS version FROM alias_events GROUP BY ALL),
m AS (SELECT *, lead(set_at) OVER w AS nxt,
        coalesce(lag(version) OVER w <> version, true) AS new
      FROM i WINDOW w AS (PARTITION BY model_name, alias ORDER BY set_at)),
r AS (SELECT *, sum(new::INTEGER) OVER (PARTITION BY model_name, alias ORDER BY set_at) AS run FROM m)
SELECT model_name, alias, any_value(version) AS version, min(set_at) AS valid_from,
  arg_max(nxt, set_at) AS valid_to
FROM r GROUP BY model_name, alias, run
"""


def version_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per registered version with training parameters and logged metrics as columns."""
    return rg.version_params(load(spark, data_dir, "model_versions"))


VERSION_PARAMS_SQL = """
SELECT model_name, version, created_at, origin,
  TRY_CAST(json_extract(params, '$.n_estimators') AS BIGINT) AS n_estimators,
  TRY_CAST(json_extract(params, '$.learning_rate') AS DOUBLE) AS learning_rate,
  TRY_CAST(json_extract(params, '$.num_leaves') AS BIGINT) AS num_leaves,
  TRY_CAST(json_extract(params, '$.scale_pos_weight') AS DOUBLE) AS scale_pos_weight,
  metrics.pr_auc AS pr_auc, metrics.roc_auc AS roc_auc, metrics.best_threshold AS best_threshold,
  metrics.incumbent_pr_auc AS incumbent_pr_auc, len(feature_order)::INTEGER AS n_features
FROM model_versions
"""
