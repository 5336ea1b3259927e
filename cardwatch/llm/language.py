"""Language identification by unigram models over a fixed vocabulary of word pieces.

For each language every piece has a probability.  The probability of a word is the sum over all ways to cut it
into pieces, which the forward algorithm adds up byte by byte.  Piece probabilities are learned by expectation
maximisation.  Single bytes are pieces too, so that every word has a probability.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.corpus import table
from cardwatch.llm.text import hashes, mix, runs, slices, utf8

UNKNOWN = "und"
LONGEST_WORD = 40  # longer runs of letters are cut here
LONGEST_PIECE = 12
SCALE = 1024.0  # probabilities are scaled by this for each byte, so that long words don't vanish
SAMPLE_TEXTS = 400  # different labelled texts of each language that the models are fitted on, about
ROUNDS = 3
CHUNK = 16_384

_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) < 91), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)) * _LETTER
_STEP = np.uint64(0x9FB21C651E98DF25)
_FILTER_BITS = np.uint64(44)


def piece_list(path: str) -> list[bytes]:
    """Lower-case word pieces of a sentencepiece vocabulary in UTF-8, and all single bytes; a space marks a word's start."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {bytes([b]) for b in range(256)}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        bare = piece.removeprefix("▁")
        if bare.isalpha() and bare == bare.lower():
            pieces.add(piece.replace("▁", " ").encode())
    return sorted(p for p in pieces if len(p) <= LONGEST_PIECE)


def lower_case(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with the letters of ASCII and Latin-1 in lower case."""
    out = _LOWER[data]
    latin = np.zeros(len(data), bool)
    latin[1:] = data[:-1] == 0xC3
    out[latin & (data >= 0x80) & (data <= 0x9E) & (data != 0x97)] += 0x20
    return out


def letter_runs(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every word: a run of letters, cut after LONGEST_WORD bytes."""
    inside = _LETTER[data]
    starts = runs(data, at, inside)
    ends = np.flatnonzero(np.append(~inside, True))
    ends = np.minimum(ends[np.searchsorted(ends, starts)], at[np.searchsorted(at, starts, side="right")]) if len(starts) else starts
    parts = -(-(ends - starts) // LONGEST_WORD)
    within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    cut = np.repeat(starts, parts) + within * LONGEST_WORD
    return cut, np.minimum(np.repeat(ends, parts) - cut, LONGEST_WORD)


class Pieces:
    """The vocabulary, and where its pieces occur in words."""

    def __init__(self, pieces: list[bytes]):
        key = np.zeros(len(pieces), np.uint64)
        for i, piece in enumerate(pieces):
            h = np.uint64(0)
            with np.errstate(over="ignore"):
                for byte in piece:
                    h = h * _STEP + np.uint64(byte + 1)
            key[i] = h
        self.order = np.argsort(key)
        self.keys = key[self.order]
        self.may_be = np.zeros(1 << 20, bool)
        self.may_be[(mix(self.keys) >> _FILTER_BITS).astype(np.int64)] = True

    def found(self, words: np.ndarray, size: np.ndarray) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """For each end and length of pieces: the words that have a piece there, and which. ``words`` has a row of bytes for each word."""
        byte = words.astype(np.uint64) + np.uint64(1)
        value, out = np.zeros_like(byte), []
        for length in range(1, min(LONGEST_PIECE, words.shape[1]) + 1):
            value[:, length - 1:] = (value[:, length - 2:-1] * _STEP if length > 1 else 0) + byte[:, length - 1:]
            here = value[:, length - 1:]
            row, col = np.nonzero(self.may_be[(mix(here) >> _FILTER_BITS).astype(np.int64)] & (np.arange(length, words.shape[1] + 1) <= size[:, None]))
            key = here[row, col]
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            real = self.keys[place] == key
            row, col, piece = row[real], col[real] + length, self.order[place[real]]
            by_end = np.argsort(col, kind="stable")
            row, col, piece = row[by_end], col[by_end], piece[by_end]
            bounds = np.searchsorted(col, np.arange(length, words.shape[1] + 2))
            out += [(end, length, row[a:b], piece[a:b]) for end, a, b in zip(range(length, words.shape[1] + 1), bounds[:-1], bounds[1:]) if b > a]
        return sorted(out, key=lambda x: (x[0], x[1]))


def forward(found: list, size: np.ndarray, scaled: np.ndarray) -> np.ndarray:
    """Scaled probability of each word's first bytes, by place, word and language."""
    total = np.zeros((int(size.max()) + 1, len(size), scaled.shape[1]))
    total[0] = 1
    for end, length, row, piece in found:
        total[end, row] += total[end - length, row] * scaled[piece]
    return total


def expected_counts(found: list, size: np.ndarray, scaled: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """How often each piece is expected in words that occur ``weight`` times in each language."""
    ahead = forward(found, size, scaled)
    back = np.zeros_like(ahead)
    each = np.arange(len(size))
    back[size, each] = weight / ahead[size, each]
    counts = np.zeros_like(scaled)
    for end, length, row, piece in reversed(found):
        use = back[end, row] * scaled[piece]
        share = use * ahead[end - length, row]
        for k in range(scaled.shape[1]):
            counts[:, k] += np.bincount(piece, share[:, k], len(counts))
        back[end - length, row] += use
    return counts


@dataclass
class LanguageModel:
    """Piece probabilities of each language, scaled by SCALE for each byte."""

    languages: list[str]
    pieces: Pieces
    scaled: np.ndarray

    def word_scores(self, words: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Log probability of each word in each language, up to a term that all languages share."""
        out = np.empty((len(size), len(self.languages)))
        order = np.argsort(size, kind="stable")
        for i in range(0, len(order), CHUNK):
            own = order[i:i + CHUNK]
            n = size[own]
            total = forward(self.pieces.found(words[own, :n.max()], n), n, self.scaled)
            out[own] = np.log(total[n, np.arange(len(own))])
        return out

    def text_scores(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each text in each language, and its number of words. Each distinct word is scored once."""
        data = lower_case(data)
        start, size = letter_runs(data, at)
        count = np.diff(np.searchsorted(start, at))
        total = np.zeros((len(count), len(self.languages)))
        if len(start):
            which, key = pd.factorize(hashes(data, start, _CODES))
            first = np.empty(len(key), np.int64)
            first[which[::-1]] = np.arange(len(which))[::-1]
            scores = self.word_scores(*spelled(data, start[first], size[first]))[which]
            has = np.flatnonzero(count)
            total[has] = np.add.reduceat(scores, (np.cumsum(count) - count)[has])
        return total, count


def spelled(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row of bytes for each word, with the space that marks its start, and the row's length."""
    place = np.arange(int(size.max()))
    rows = np.where(place < size[:, None], data[np.minimum(start[:, None] + place, len(data) - 1)], 0)
    return np.concatenate([np.full((len(start), 1), 32), rows], 1).astype(np.uint8), size + 1


def fit(words: pd.DataFrame, pieces: list[bytes], rounds: int = ROUNDS) -> LanguageModel:
    """Learn piece probabilities from word counts: a row for each language (lang), word in UTF-8 (word) and count (n)."""
    languages = sorted(words["lang"].unique())
    known = Pieces(pieces)
    length = np.array([len(p) for p in pieces])
    chance = np.full((len(pieces), len(languages)), 1 / len(pieces))
    table_ = words.pivot_table(index="word", columns="lang", values="n", aggfunc="sum", fill_value=0)[languages] if languages else None
    chunks = []
    if languages:
        rows = sorted(zip(table_.index, table_.to_numpy(float)), key=lambda x: len(x[0]))
        for i in range(0, len(rows), CHUNK):
            own = rows[i:i + CHUNK]
            size = np.array([len(w) for w, _ in own])
            data = np.frombuffer(b"".join(w for w, _ in own), np.uint8)
            text, n = spelled(data, np.cumsum(size) - size, size)
            chunks.append((known.found(text, n), n, np.array([c for _, c in own])))
    for _ in range(rounds if languages else 0):
        counts = sum(expected_counts(found, n, chance * SCALE ** length[:, None], weight) for found, n, weight in chunks)
        chance = (counts + 0.01) / (counts + 0.01).sum(0)
    return LanguageModel(languages, known, chance * SCALE ** length[:, None])


def learned_from(docs: DataFrame, learn: Column, pieces: list[bytes], sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Fit a model on about ``sample_texts`` texts of each language among the rows that meet ``learn`` and have a lang.

    Copies of a text count once.
    """
    labelled = docs.filter(learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    share = F.lit(0.0)
    for lang, n in labelled.groupBy("lang").agg(F.count_distinct(F.xxhash64("text"))).collect():
        share = F.when(F.col("lang") == lang, F.lit(sample_texts / n)).otherwise(share)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                own = batch.filter(pa.compute.equal(batch.column("lang"), lang))
                data, at = utf8(own.column("text"))
                data = lower_case(data)
                raw, (start, size) = data.tobytes(), letter_runs(data, at)
                words = pd.Series([raw[a:a + n] for a, n in zip(start, size)], dtype=object).value_counts()
                yield pa.record_batch({"lang": pa.array([lang] * len(words), pa.string()), "word": pa.array(list(words.index), pa.binary()), "n": pa.array(words.to_numpy(np.int64))})

    sample = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).select("lang", "text").distinct()
    return fit(sample.mapInArrow(counted, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")).toPandas(), pieces)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score, the probability of that language among all learned ones, to each row.

    Texts that are null or have no letter get ``und`` and 0, as does everything if no language was learned.
    Columns of these names are replaced.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in slices(batches, "text", 1 << 20):
            data, at = utf8(batch.column("text"))
            best, score = np.full(len(batch), len(model.languages)), np.zeros(len(batch))
            if model.languages:
                total, count = model.text_scores(data, at)
                plain = np.concatenate([[0], np.cumsum(_LETTER[data] & (data < 128))])
                sure = plain[at[1:]] > plain[at[:-1]]
                for i in np.flatnonzero((count > 0) & ~sure):
                    sure[i] = any(c.isalpha() for c in batch.column("text")[int(i)].as_py())
                best[sure] = total[sure].argmax(1)
                score[sure] = 1 / np.exp(total[sure] - total[sure].max(1, keepdims=True)).sum(1)
            columns = {name: batch.column(name) for name in kept} | {"lang_pred": pa.array(names[best], pa.string()), "score": pa.array(score)}
            yield pa.record_batch(columns)

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    schema = docs.select(kept).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(kept).mapInArrow(label, schema)


def default_pieces() -> list[bytes]:
    return piece_list(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def held_out(buckets: int, bucket: int) -> Column:
    """Whether a document belongs to the part that nothing is learned from: CRC-32 of its id as text, by remainder."""
    return F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % buckets == bucket, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by models learned from three quarters of them."""
    docs = table(spark, data_dir, "documents")
    model = learned_from(docs, ~held_out(4, 2), default_pieces())
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")
