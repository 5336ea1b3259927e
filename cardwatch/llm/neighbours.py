"""Approximate nearest neighbours by inner product, with candidates abandoned after some of their dimensions.

Vectors get one more component, so that all have the same length and the nearest by distance has the largest inner
product.  They are rotated at random and put in the list of their nearest centre.  A query visits the nearest
lists.  There, distances grow block of dimensions by block; after each block a hypothesis test asks whether the
distance so far still allows a place among the nearest, and candidates that fail it are left.

Equal vectors are one entry of the index, with the smallest of their ids: more can't be among the nearest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.corpus import stored, table

QUERY_EVERY = 20
NEAREST = 20
SAMPLE_VECTORS = 20_000  # the centres are fitted on about so many
BLOCK = 16  # dimensions between two tests
DOUBT = 2.1  # a candidate is left when its distance so far is beyond the limit by this many standard errors
PART_ROWS = 8192  # entries of a list that one task searches at once

ROWS = "vec_id long, vector binary, length double"
FOUND = "query long, node long, score double"


@dataclass(frozen=True)
class Index:
    """Centres of the lists, the rotation, and the common squared length."""

    centres: np.ndarray
    rotation: np.ndarray
    length: float

    def turned(self, x: np.ndarray, query: bool) -> np.ndarray:
        """Vectors with their last component, rotated; that of a query is 0."""
        rest = np.zeros(len(x)) if query else np.sqrt(np.maximum(self.length - np.square(x, dtype=float).sum(1), 0))
        return np.concatenate([x, rest[:, None]], 1) @ self.rotation

    def lists(self, turned: np.ndarray, n: int) -> np.ndarray:
        """The n nearest lists of each vector."""
        distance = np.square(self.centres).sum(1) - 2 * turned @ self.centres.T
        return np.argsort(distance, 1, kind="stable")[:, :n]


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id, vector (32-bit floats as binary) and its squared length, of the rows that can be compared.

    Left out are nulls, zero vectors, those with null or non-finite components, and those with another number of
    components than most have.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.filter(F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)))
    common = good.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    good = good.filter(F.size("embedding") == (common.d if common else 0))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [np.asarray(v.values.to_numpy(zero_copy_only=False), np.float32) + np.float32(0) for v in batch.column("embedding")]
            yield pa.record_batch({"vec_id": batch.column("vec_id").cast(pa.int64()), "vector": pa.array([v.tobytes() for v in x], pa.binary()),
                                   "length": pa.array([float(np.square(v, dtype=float).sum()) for v in x], pa.float64())})

    return good.select("vec_id", "embedding").mapInArrow(packed, ROWS)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float32).reshape(len(column), -1)


def distinct_vectors(rows: DataFrame, keep: int) -> DataFrame:
    """Each distinct vector with its ``keep`` smallest ids, the first of which names it (node)."""
    def smallest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            groups = frame.sort_values("vec_id").drop_duplicates(["vec_id", "vector"]).groupby("vector", sort=False)
            yield groups.agg(length=("length", "first"), ids=("vec_id", lambda x: list(x[:keep]))).reset_index()

    return (rows.mapInPandas(smallest, "vector binary, length double, ids array<long>").groupBy("vector")
            .agg(F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))), 1, keep).alias("ids"), F.max("length").alias("length"))
            .select(F.element_at("ids", 1).alias("node"), "vector", "length", "ids"))


def fitted(nodes: DataFrame, seed: int = 5, rounds: int = 8) -> Index:
    """Fit the centres by k-means on a sample of the distinct vectors; there are half as many as the root of their number."""
    n, length = nodes.agg(F.count("*"), F.max("length")).first()
    share = int(1_000_000 * min(1.0, SAMPLE_VECTORS / n))
    x = _matrix(nodes.filter(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) <= share).orderBy("node").select("vector").toPandas()["vector"])
    r = np.random.default_rng(seed)
    rotation = np.linalg.qr(r.normal(size=(x.shape[1] + 1, x.shape[1] + 1)))[0]
    turned = Index(np.zeros((1, x.shape[1] + 1)), rotation, length).turned(x, query=False)
    index = Index(turned[r.permutation(len(x))[:max(1, round(n ** 0.5 / 2))]], rotation, length)
    for _ in range(rounds):
        own = index.lists(turned, 1)[:, 0]
        count = np.bincount(own, minlength=len(index.centres))
        total = np.zeros_like(index.centres)
        np.add.at(total, own, turned)
        index = Index(np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], index.centres), rotation, length)
    return index


def scan(blocks: list[np.ndarray], query: np.ndarray, k: int) -> np.ndarray:
    """Rows of the k nearest vectors, from the nearest; ``blocks`` holds the vectors' dimensions in groups, a row for each.

    The limit is the k-th distance among the vectors that the first block of dimensions favours.
    """
    dims = len(query)
    parts = np.split(query, range(BLOCK, dims, BLOCK))
    alive = np.arange(blocks[0].shape[1])
    so_far = np.square(blocks[0] - parts[0][:, None]).sum(0)
    if len(alive) > 4 * k:
        likely = np.argpartition(so_far, 2 * k)[:2 * k]
        limit = np.partition(sum(np.square(b[:, likely] - p[:, None]).sum(0) for b, p in zip(blocks, parts)), k - 1)[k - 1]
    else:
        limit = np.inf
    seen = BLOCK
    for block, part in zip(blocks[1:], parts[1:]):
        keep = so_far * dims / seen <= limit * (1 + DOUBT / seen ** 0.5) ** 2
        alive, so_far = alive[keep], so_far[keep]
        so_far = so_far + np.square(block[:, alive] - part[:, None]).sum(0)
        seen += len(part)
    return alive[np.argsort(so_far, kind="stable")[:k]]


def inner_products(x: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact scores in double precision; equal vectors get equal ones."""
    return (x.astype(float) * query.astype(float)).sum(1)


def nearest(vectors: DataFrame, query_every: int = QUERY_EVERY, k: int = NEAREST, probes: float = 0.75) -> DataFrame:
    """The k rows with the largest inner product for each row whose vec_id is divisible by ``query_every``, itself left out.

    Columns: query_id, rank (from 1), vec_id, score; ties go to the smaller vec_id. ``vectors`` has vec_id and
    embedding.  Rows that can't be compared (see ``usable``) are neither queries nor found.  Rows that repeat a
    vec_id with the same vector count once.  A query visits the share ``probes`` of the lists, but 32 at least.
    """
    rows = stored(usable(vectors), "vectors")
    nodes = stored(distinct_vectors(rows, k + 1), "distinct-vectors")
    if nodes.isEmpty():
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = fitted(nodes)

    def routed(n: int, query: bool):
        def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                if len(frame):
                    lists = index.lists(index.turned(_matrix(frame["vector"]), query), n)
                    yield frame.loc[frame.index.repeat(lists.shape[1])].assign(list=lists.ravel())
        return route

    entries = stored(nodes.select("node", "vector").mapInPandas(routed(1, False), "node long, vector binary, list int"), "lists")
    asked = rows.filter(F.col("vec_id") % query_every == 0).select("vec_id", "vector").distinct().join(nodes.select("vector", "node"), "vector").select("vec_id", "node")
    asked = stored(asked, "queries")
    parts = stored(entries.groupBy("list").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts")), "list-parts")
    queries = (nodes.join(asked.select("node").distinct(), "node").select("node", "vector")
               .mapInPandas(routed(max(32, round(probes * len(index.centres))), True), "node long, vector binary, list int").join(F.broadcast(parts), "list")
               .select("list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "node", "vector"))
    split = entries.join(F.broadcast(parts), "list").select("list", F.pmod(F.xxhash64("node"), "parts").cast("int").alias("part"), "node", "vector")

    def search(asking: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or own.empty:
            return pd.DataFrame({"query": [], "node": [], "score": []})
        x, q, names = _matrix(own["vector"]), _matrix(asking["vector"]), own["node"].to_numpy()
        columns = np.ascontiguousarray(index.turned(x, False).T)
        blocks = np.split(columns, range(BLOCK, len(columns), BLOCK))
        found = [scan(blocks, turned, k + 1) for turned in index.turned(q, True)]
        return pd.DataFrame({"query": np.repeat(asking["node"].to_numpy(), [len(f) for f in found]), "node": names[np.concatenate(found)],
                             "score": np.concatenate([inner_products(x[f], v) for f, v in zip(found, q)])})

    hits = queries.groupBy("list", "part").cogroup(split.groupBy("list", "part")).applyInPandas(search, FOUND)
    best = hits.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "node"))).filter(F.col("place") <= k + 1)
    spread = best.join(nodes.select("node", "ids"), "node").select("query", "score", F.explode("ids").alias("vec_id"))
    few = spread.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))).filter(F.col("place") <= k + 1)
    answers = few.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found"))
    own = asked.join(answers, asked["node"] == answers["query"]).select(
        F.col("vec_id").alias("query_id"), F.slice(F.filter("found", lambda f: f["vec_id"] != F.col("vec_id")), 1, k).alias("found"))
    return own.select("query_id", F.posexplode("found").alias("rank", "f")).select("query_id", (F.col("rank") + 1).alias("rank"), "f.vec_id", "f.score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(table(spark, data_dir, "embeddings"))
