"""Replacing whole tables, and the predictions and evaluations that several jobs share."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardwatch.plans import evaluation, models
from cardwatch.sources.feature_store import DuplicateKeyError, feature_table_metadata, read_feature_table, write_feature_table
from cardwatch.sources.tables import replace_table
from support import data_dir


def values(spark, path: str) -> list[int]:
    return sorted(r["id"] for r in spark.read.parquet(path).collect())


def test_a_write_that_stops_halfway_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "numbers")
    replace_table(spark.range(3), path)
    fails_late = spark.range(0, 1000, 1, 4).withColumn("id", F.when(F.col("id") < 900, F.col("id")).otherwise(F.raise_error(F.lit("stopped")).cast("long")))
    with pytest.raises(Exception, match="stopped"):
        replace_table(fails_late, path)
    assert values(spark, path) == [0, 1, 2]
    assert [p.name for p in tmp_path.iterdir()] == ["numbers"]


def test_a_table_may_be_made_from_the_one_it_replaces(spark, tmp_path):
    path = str(tmp_path / "numbers")
    replace_table(spark.range(3), path)
    replace_table(spark.read.parquet(path).withColumn("id", F.col("id") + 10), path)
    assert values(spark, path) == [10, 11, 12]
    earlier, = (p for p in tmp_path.iterdir() if p.name.startswith("numbers-until-"))
    assert values(spark, str(earlier)) == [0, 1, 2]


@pytest.mark.parametrize("bad", [[(1, 5), (1, 5)], [(None, 5)], [(1, None), (2, 5)]])
def test_a_feature_table_keeps_its_rows_if_new_keys_are_bad(spark, tmp_path, bad):
    path = str(tmp_path / "features")
    write_feature_table(spark.createDataFrame([(1, 5), (1, 6)], "id long, at long"), path, ["id", "at"], "at", "two rows")
    with pytest.raises(DuplicateKeyError):
        write_feature_table(spark.createDataFrame(bad, "id long, at long"), path, ["id", "at"], "at", "bad rows")
    assert values(spark, path) == [1, 1]
    assert read_feature_table(spark, path).columns == ["id", "at"]
    assert feature_table_metadata(spark, path)["description"] == "two rows"


def test_all_evaluations_are_in_one_table(spark, tmp_path):
    folder, out = data_dir("sf0.001"), str(tmp_path)
    versions = evaluation.version_evaluation(spark, folder, out_dir=out).count()
    decision = evaluation.promotion_decision(spark, folder, out_dir=out).first()
    registered = models.registry_reevaluation(spark, folder, out_dir=out).count()
    table = spark.read.parquet(f"{out}/model_evaluations")
    assert {r["kind"]: r["count"] for r in table.groupBy("kind").count().collect()} == {"logged scores": versions, "gate": 1, "reevaluation": registered}
    gate = table.where("kind = 'gate'").first()
    assert (gate["champion_version"], gate["model_version"], gate["champion_pr_auc"], gate["pr_auc"], gate["promoted"]) == (
        5, 6, decision["champion_pr_auc"], decision["challenger_pr_auc"], decision["promoted"])
