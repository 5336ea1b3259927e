"""A text corpus made ready for training: language, near copies, benchmark passages, personal data, packing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import benchmark_leaks, language, near_copies, packing, pii
from cardwatch.llm.corpus import keys, stored, table
from cardwatch.llm.token_files import tokenizer_file

MIN_LANGUAGE_SCORE = 0.5
ROW = "_pipeline_row"  # tells rows apart from the first stage on: a doc_id may be missing or repeat


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a stored key for each row, unless an earlier stage gave them one."""
    return docs if ROW in docs.columns else stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "keyed")


def with_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a known language, correct their lang and give each row a key; those without letters or a likely language go.

    If no document has a lang, no language is known and all documents stay as they are.
    """
    model = language.learned_from(docs, F.lit(True), language.default_pieces())
    if not model.languages:
        return docs.withColumn(ROW, F.monotonically_increasing_id())
    given = docs.withColumnsRenamed({c: f"{c}_given" for c in ("lang_pred", "score")})
    found = language.identify(given, model).filter((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return found.withColumn("lang", F.col("lang_pred")).select(given.columns).toDF(*docs.columns).withColumn(ROW, F.monotonically_increasing_id())


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: the first with the smallest id, or the first if none has an id."""
    docs = keyed(docs)
    groups = near_copies.near_copies(docs.withColumn("doc_id", F.col(ROW))).select(F.col("doc_id").alias(ROW), "component_id")
    members = stored(groups.join(docs.select(ROW, "doc_id"), ROW), "members")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", ROW)).alias("first"))
    extra = members.join(first.select(f"first.{ROW}"), ROW, "left_anti").select(ROW)
    return docs.join(keys(extra), ROW, "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark passage."""
    docs = keyed(docs)
    leaks = benchmark_leaks.find_leaks(docs.withColumn("doc_id", F.col(ROW)), table(spark, data_dir, "benchmark"))
    return docs.join(keys(leaks.select(F.col("doc_id").alias(ROW))), ROW, "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask personal data in the texts."""
    return pii.mask_personal_data(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.packed_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", with_language),
    ("near copies", without_copies),
    ("benchmark passages", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``data_dir``; each stage's result is written and read again."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
