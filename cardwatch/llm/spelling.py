"""Spelling variants grouped under their most frequent form.

Words one edit apart are found in bit-sliced position indexes: for every place and letter, one bit for each word of
a group tells whether the word has that letter there.  A query word is read letter by letter.  One set of bits holds
the words that agree so far, one those with a single replaced letter, and one those with a letter more, which are read
a place further on.  Every step handles 64 words at once.

Of two words with one edit between them, the first halves agree or the second halves do.  So words meet in groups
of equal halves, and no word is compared with the whole vocabulary.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.corpus import stored

RUN = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LETTERS = 5
MIN_COUNT = 3
GROUP_WORDS = 4096
BLOCK_BITS = 1 << 22  # words of a group times words looked up at once


def words_of(docs: DataFrame) -> DataFrame:
    """Every word of every text, with its doc_id: runs of Latin letters, A-Z as a-z.  A null text has none."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(RUN), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def vocabulary(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Words with enough letters that occur often enough, each with its count n.  Null words don't count."""
    return words.filter(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


def one_edit_pairs(words: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) of places in ``words``, all with ``size`` letters or one more, where one edit turns i into j.

    i always has ``size`` letters.  Pairs of equally long words come both ways.
    """
    n = len(words)
    text = np.array(words, dtype=f"<U{size + 2}").view(np.uint32).reshape(n, size + 2)
    letters, code = np.unique(text, return_inverse=True)  # the first letter is the zero after a word's end
    code = code.reshape(text.shape)
    wide = -(-n // 64) * 8
    index = np.zeros((size + 2, len(letters), wide), np.uint8)
    for place in range(size + 2):
        for letter in np.unique(code[:, place]):
            bits = np.packbits(code[:, place] == letter, bitorder="little")
            index[place, letter, :len(bits)] = bits
    index = index.view(np.uint64)
    query = np.flatnonzero(code[:, size] == 0)
    found = []
    step = max(1, BLOCK_BITS // n)
    for own in np.split(query, range(step, len(query), step)):
        same = np.full((len(own), wide // 8), np.uint64(0xFFFFFFFFFFFFFFFF))
        replaced, longer = np.zeros_like(same), np.zeros_like(same)
        for place in range(size):
            letter = code[own, place]
            here, next_place = index[place, letter], index[place + 1, letter]
            replaced = replaced & here | same & ~here
            longer = (longer | same) & next_place
            same &= here
        near = replaced & index[size, 0] | (longer | same) & ~index[size, 0] & index[size + 1, 0]
        i, j = np.nonzero(np.unpackbits(near.view(np.uint8), axis=1, count=n, bitorder="little"))
        found.append((own[i], j))
    return tuple(np.concatenate(x).astype(np.int64) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _near_in_group(rows: pd.DataFrame) -> pd.DataFrame:
    """For each word of a group, how many near words it has there, and the most frequent of them."""
    rows = rows.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)  # code-point order, as in Spark
    size = int(rows["size"].iloc[0])
    i, j = one_edit_pairs(list(rows["word"]), size)
    half, first_half, first = rows["half"].to_numpy(), rows["first_half"].to_numpy(), rows["first"].to_numpy()
    # A pair belongs to the group of its first halves if they agree, else to that of its second halves.
    own = (half[i] == half[j]) & (first[i] == first[j]) & (first[i] | (first_half[i] != first_half[j]))
    i, j = i[own], j[own]
    longer = rows["word"].str.len().to_numpy()[j] > size
    pairs = pd.DataFrame({"word": np.concatenate([i, j[longer]]), "near": np.concatenate([j, i[longer]])})
    best = pairs.groupby("word")["near"].agg(["size", "min"])
    return pd.DataFrame({"word": rows["word"].to_numpy()[best.index], "near": best["size"].to_numpy(),
                         "form": rows["word"].to_numpy()[best["min"]], "form_n": rows["n"].to_numpy()[best["min"]]})


def near_words(words: DataFrame) -> DataFrame:
    """For each word that has near words: their number n_near, and the most frequent (form, form_n)."""
    buckets = 1 + words.count() // GROUP_WORDS
    sized = words.withColumn("size", F.explode(F.array(F.length("word") - 1, F.length("word"))))
    half = F.floor(F.col("size") / 2).cast("int")

    def key(part: Column) -> Column:
        return F.xxhash64(part)

    sides = sized.withColumn("first_half", key(F.substr("word", F.lit(1), half))).select("*", F.explode(F.array(
        F.struct(F.lit(True).alias("first"), F.col("first_half").alias("half")), F.struct(F.lit(False).alias("first"), key(F.right("word", half)).alias("half")))).alias("side"))
    grouped = sides.select("word", "n", "size", "first_half", "side.first", "side.half").withColumn("bucket", F.pmod("half", F.lit(buckets)))
    found = grouped.groupBy("size", "bucket").applyInPandas(_near_in_group, "word string, near long, form string, form_n long")
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def with_roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last: columns word and root of each word that has a form.

    Each round doubles the steps taken.  Forms are at least twice as frequent as their words, so chains end.
    """
    steps = forms.select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")), "roots")
        if steps.filter("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.select("word", "root")


def spelling_variants(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Group the words of a corpus (column word, one row for each occurrence) under their likely right spelling.

    Two words are near if one inserted, deleted or replaced code point makes them equal.  A word's form is its most
    frequent near word, the first in code-point order among equals, if that is at least twice as frequent as the word.

    Returns word, form (or null), root (the last form reached, or the word itself), n, n_near and form_n for each word
    with ``min_letters`` code points and ``min_count`` occurrences.  Null words and other columns are ignored.
    """
    known = stored(vocabulary(words, min_letters, min_count), "vocabulary")
    near = known.join(near_words(known), "word", "left")
    has_form = F.col("form_n") >= 2 * F.col("n")
    formed = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(has_form, F.col("form")).alias("form"),
                                F.when(has_form, F.col("form_n")).alias("form_n")), "forms")
    roots = with_roots(formed.filter("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def corpus_spelling(docs: DataFrame) -> DataFrame:
    """Spelling variants of all words in the texts of ``docs``."""
    return spelling_variants(words_of(docs))
