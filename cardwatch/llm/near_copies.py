"""Near copies by a join on the Jaccard similarity of word shingles, as a T-occurrence search.

Two texts with n shingles or more each are linked only if they share T of them.  DivideSkip answers this in two
steps.  The inverted lists of a text's rarest shingles are short: they are merged, and whoever appears there is a
candidate, since a text that is missing from all of them can't reach T.  The long lists aren't merged: each
candidate is looked for in them by binary search, until T is reached or out of reach.

Equal sets are joined into one class first, so exact copies cost nothing.  In a short list with many similar
texts, each is compared with one hub of the list; only texts that are still in different components afterwards
are compared with each other, and of these only pairs whose sets can't differ in too many shingles by their bitmaps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.components import components
from cardwatch.llm.corpus import hash_bitmap, keys, may_hold, stored, table
from cardwatch.llm.text import mix, shingles, slices, utf8

WIDTH = 5
PERCENT = 80
OUTLINE = 256
HUBS = 8  # at most so many different ones for a text
ODD_WORDS = 8  # 64 classes of hashes each
_PART = 1 << 22  # shingles counted by one task, about

PROFILE = "doc_id long, text_id long, n_shingles long, set_id long"


def _sets(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, at = shingles(*utf8(batch.column("text")), width)
    for start, end in zip(at[:-1], at[1:]):
        yield np.unique(hashes[start:end])


def _set_id(own: np.ndarray) -> int:
    return int(mix(own).sum(dtype=np.uint64).astype(np.int64)) if len(own) else 0


def _different(batch: pa.RecordBatch, width: int) -> dict[int, np.ndarray]:
    """The different sets of a batch that aren't empty, by their identity."""
    return {_set_id(x): x for x in _sets(batch, width) if len(x)}


def _text_id() -> Column:
    """A hash by which the texts of rows without a doc_id are found again."""
    return F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("text_id")


def profiles(docs: DataFrame, width: int) -> DataFrame:
    """Size and identity of every text's shingle set."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            own = [(len(x), _set_id(x)) for x in _sets(batch, width)]
            size, name = np.array(own, np.int64).reshape(-1, 2).T
            yield pa.record_batch({"doc_id": batch.column("doc_id").cast(pa.int64()), "text_id": batch.column("text_id"),
                                   "n_shingles": pa.array(size), "set_id": pa.array(name)})

    return docs.select("doc_id", "text", _text_id()).mapInArrow(profile, PROFILE)


def shared_shingles(docs: DataFrame, width: int, total: int) -> np.ndarray:
    """A bitmap of the shingles that occur in several texts, out of ``total`` in all.

    Every shingle is counted, as 4 bytes in one of many parts; the parts grow in number with the corpus, not in
    size.  A batch of texts sends each shingle twice at most, however many of its texts hold it.
    """
    parts = total // _PART + 1

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            own = list(_different(batch, width).values())
            if own:
                found = np.sort(np.concatenate(own))
                found = found[np.append([True, True], found[2:] != found[:-2])[:len(found)]]
                part = ((found >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)
                order = np.argsort(part, kind="stable")
                filled, first = np.unique(part[order], return_index=True)
                low = np.split(found[order].astype(np.uint32), first[1:])
                yield pa.record_batch({"part": pa.array(filled), "low": pa.array([x.tobytes() for x in low], pa.binary())})

    def repeated(rows: pa.Table) -> pa.Table:
        low = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in rows.column("low")]))
        return pa.table({"shingle": pa.array(np.unique(low[1:][low[1:] == low[:-1]]).astype(np.int64))})

    several = docs.select("text").mapInArrow(dealt, "part int, low binary").groupBy("part").applyInArrow(repeated, "shingle long")
    return hash_bitmap(several, F.col("shingle"))


def short_lists(docs: DataFrame, width: int, percent: int, shared: np.ndarray) -> DataFrame:
    """Entries (shingle, set_id, n, at) of the inverted lists that have to be merged.

    A set of n shares at least T = ceil(n * percent / 100) shingles with whatever it links to, so its n - T + 1
    rarest hold one of them.  Shingles of a single text are the rarest.  Their lists link nothing and are left out, so
    a text with that many of its own has no entries.  ``at`` counts the set's rarer shingles.
    """
    shared = docs.sparkSession.sparkContext.broadcast(shared)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            own = _different(batch, width)
            found, at = [], []
            for x in own.values():
                several = x[may_hold(shared.value, x)]
                single = len(x) - len(several)
                found.append(several[:max(len(x) + (-percent * len(x) // 100) + 1 - single, 0)])
                at.append(single + np.arange(len(found[-1]), dtype=np.int32))
            if found:
                each = list(map(len, found))
                sizes = np.fromiter(map(len, own.values()), np.int32)
                yield pa.record_batch({"shingle": pa.array(np.concatenate(found).view(np.int64)), "set_id": pa.array(np.repeat(np.fromiter(own, np.int64), each)),
                                       "n": pa.array(np.repeat(sizes, each)), "at": pa.array(np.concatenate(at).astype(np.int32))})

    return docs.select("text").mapInArrow(entries, "shingle long, set_id long, n int, at int")


def _outline(own: np.ndarray) -> bytes:
    """How many of a set's shingles fall in each of OUTLINE classes of hashes."""
    return np.bincount((own >> np.uint64(40)).astype(np.int64) % OUTLINE, minlength=OUTLINE).clip(max=65535).astype("<u2").tobytes()


def _odd(own: np.ndarray) -> np.ndarray:
    """One bit for each of 64 * ODD_WORDS classes of hashes: whether an odd number of the set's shingles falls in it."""
    counts = np.bincount((own >> np.uint64(40)).astype(np.int64) % (64 * ODD_WORDS), minlength=64 * ODD_WORDS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _passing(pairs: DataFrame, sets: DataFrame, column: str, test: Callable[[np.ndarray, np.ndarray], bool]) -> DataFrame:
    """Those pairs (a, b) of sets whose values in ``column`` pass a test."""
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = zip(batch.column("value_a"), batch.column("value_b"))
            keep = [test(np.frombuffer(x.as_buffer(), np.uint8), np.frombuffer(y.as_buffer(), np.uint8)) for x, y in values]
            yield pa.record_batch({"a": batch.column("a"), "b": batch.column("b")}).filter(pa.array(keep, pa.bool_()))

    needed = keys(pairs.select(F.explode(F.array("a", "b")).alias("set_id")))
    sets = sets.select("set_id", column).join(needed, "set_id", "left_semi")
    whole = pairs.join(sets.select(F.col("set_id").alias("a"), F.col(column).alias("value_a")), "a").join(
        sets.select(F.col("set_id").alias("b"), F.col(column).alias("value_b")), "b")
    return whole.select("a", "b", "value_a", "value_b").mapInArrow(probe, "a long, b long")


def _linked(pairs: DataFrame, sets: DataFrame, whole: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Those pairs (a, b) of sets that share enough shingles.

    The outlines of two sets bound what they can share, which settles most pairs.  For the others the smaller set
    is looked up in the larger; ``whole`` returns the hashes of the sets with given identities.
    """
    def enough(shared: int, size_a: int, size_b: int) -> bool:
        return 100 * shared >= percent * (size_a + size_b - shared)

    def may_share(x: np.ndarray, y: np.ndarray) -> bool:
        a, b = x.view("<u2").astype(int), y.view("<u2").astype(int)
        return max(a.max(), b.max()) == 65535 or enough(int(np.minimum(a, b).sum()), int(a.sum()), int(b.sum()))

    def share(x: np.ndarray, y: np.ndarray) -> bool:
        a, b = sorted((x.view(np.uint64), y.view(np.uint64)), key=len)
        return enough(int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum()), len(a), len(b))

    likely = stored(_passing(pairs, sets, "outline", may_share), "likely-pairs")
    return _passing(likely, whole(likely.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()), "hashes", share)


def _of_sets(docs: DataFrame, profile: DataFrame, wanted: DataFrame, width: int, make: Callable[[list[np.ndarray]], dict], schema: str) -> DataFrame:
    """What ``make`` returns for the shingle sets whose set_id is ``wanted``, from one text of each."""
    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            own = list(_sets(batch, width))
            yield pa.record_batch({"set_id": pa.array([_set_id(x) for x in own], pa.int64())} | make(own))

    holders = stored(profile.join(wanted, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.min("text_id").alias("text_id")), "holders")
    named = docs.select("doc_id", "text").join(keys(holders.filter("doc_id is not null").select("doc_id")), "doc_id", "left_semi").select("text")
    nameless = docs.filter("doc_id is null").select("text", _text_id()).join(keys(holders.filter("doc_id is null").select("text_id")), "text_id", "left_semi").select("text").distinct()
    return named.unionByName(nameless).mapInArrow(made, f"set_id long, {schema}")


def set_links(docs: DataFrame, profile: DataFrame, width: int, percent: int) -> DataFrame:
    """Components (node, component) of the links between different shingle sets."""
    total = profile.agg(F.sum("n_shingles")).first()[0] or 0
    lists = stored(short_lists(docs, width, percent, shared_shingles(docs, width, total)).distinct(), "short-lists")

    odd = [f"odd_{i}" for i in range(ODD_WORDS)]

    def outlines(own: list[np.ndarray]) -> dict:
        bits = np.array([_odd(x) for x in own]).reshape(len(own), ODD_WORDS)
        return {"outline": pa.array([_outline(x) for x in own], pa.binary())} | {x: pa.array(bits[:, i]) for i, x in enumerate(odd)}

    def whole(wanted: DataFrame) -> DataFrame:
        return _of_sets(docs, profile, wanted, width, lambda own: {"hashes": pa.array([x.tobytes() for x in own], pa.binary())}, "hashes binary")

    sets = stored(_of_sets(docs, profile, lists.select("set_id").distinct(), width, outlines, ", ".join(["outline binary", *(f"{x} long" for x in odd)])), "sets")

    size_fits = (100 * F.least("n", "n_b") >= percent * F.greatest("n", "n_b"))
    # Two linked sets share so many shingles that the rarest shared one has few rarer ones in either set; later lists
    # needn't be tried for them.
    needed = F.lit(percent).cast("long") * (F.col("n") + F.col("n_b"))
    early = (needed <= (100 + percent) * (F.col("n") - F.col("at")).cast("long")) & (needed <= (100 + percent) * (F.col("n_b") - F.col("at_b")).cast("long"))
    # The lists of a large group have several hubs, so that a text which is unlike one may be linked to another.
    order = F.xxhash64("set_id", F.col("shingle") % HUBS)
    hubs = lists.groupBy("shingle").agg(F.min(F.struct(order.alias("order"), F.col("set_id").alias("hub"), F.col("n").alias("n_b"), F.col("at").alias("at_b"))).alias("h"))
    spokes = lists.join(hubs.select("shingle", "h.hub", "h.n_b", "h.at_b"), "shingle").filter(size_fits & early & (F.col("set_id") != F.col("hub")))
    links = stored(_linked(stored(spokes.select(F.col("set_id").alias("a"), F.col("hub").alias("b")).distinct(), "hub-pairs"), sets, whole, percent), "hub-links")
    joined = components(links)

    # Lists whose texts aren't in one component yet: compare across the components.
    # Each differing bit of their bitmaps stands for a shingle that only one of them has, and those are few too.
    placed = lists.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    mixed = placed.groupBy("shingle").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least < most")
    rest = stored(placed.join(mixed.select("shingle"), "shingle"), "mixed-lists").join(sets.select("set_id", *odd).dropDuplicates(["set_id"]), "set_id")
    other = rest.select("shingle", F.col("set_id").alias("b"), F.col("n").alias("n_b"), F.col("at").alias("at_b"), F.col("component").alias("component_b"),
                        *(F.col(x).alias(f"{x}_b") for x in odd))
    differing = sum(F.bit_count(F.col(x).bitwiseXOR(F.col(f"{x}_b"))) for x in odd)
    similar = (100 + percent) * differing <= (100 - percent) * (F.col("n") + F.col("n_b"))
    pairs = rest.join(other, "shingle").filter((F.col("component") < F.col("component_b")) & size_fits & early & similar)
    more = _linked(stored(pairs.select(F.col("set_id").alias("a"), "b").distinct(), "other-pairs"), sets, whole, percent)
    return components(links.unionByName(more))


def near_copies(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Per document: doc_id, n_shingles, and the smallest doc_id that it reaches by links (component_id).

    Texts link when they share ``percent`` of all their distinct shingles.  Texts that are null, empty or without
    words have no shingles and link with nothing.  Rows without a doc_id take part, but name no component.
    """
    texts = stored(profiles(docs, width), "profiles")
    joined = set_links(docs, texts, width, percent)
    classes = texts.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    named = classes.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    first = named.groupBy("component").agg(F.min("first").alias("component_id"), F.sum("copies").alias("copies")).filter("copies > 1")
    names = named.select("set_id", "component").join(first, "component").select("set_id", "component_id")
    return texts.join(names, (texts["set_id"] == names["set_id"]) & (texts["n_shingles"] > 0), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_copies(table(spark, data_dir, "documents"))
