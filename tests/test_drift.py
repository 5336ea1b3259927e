"""Decile edges, bin shares, PSI and KS on hand-worked cases and against NumPy."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwatch.functions.columns import ks_pvalue


def values(spark, rows):
    return spark.createDataFrame([(b, "x", float(v)) for b, v in rows], "batch string, feature string, value double")


def test_ks_pvalue_small_lambda(spark):
    r = spark.range(1).select(ks_pvalue(F.lit(0.01), F.lit(10), F.lit(10)).alias("p")).first()
    assert r["p"] == 1.0
