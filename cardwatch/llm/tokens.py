"""Token ids of whole texts, with each distinct stretch of text tokenised once.

The tokenizers library takes far longer over a text than over its distinct
words.  A text is therefore cut where every tokenizer served here cuts as well,
before white space that follows something else and between an ASCII letter or
digit and a full stop or comma.  Each new stretch goes through the library; the
ids of known stretches are copied from a table that the worker keeps.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from cardwatch.llm.text import IS_SPACE, hashes, mix

TOGETHER = 4096  # stretches that go through the library at once: it returns far more than the ids of each
_ALNUM = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123)])
_STOPS = np.isin(np.arange(256), [ord("."), ord(",")])
_CODES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93))


def cuts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where the stretches start: every text's start, and the safe places inside texts.

    White space beyond ASCII is two bytes from C2, or three from E1 to E3.  After bytes that could
    end such a character there is no cut, for a run of white space must stay whole.
    """
    space = IS_SPACE[data]
    solid = ~space
    after = np.zeros((4, len(data)), np.uint8)
    for k in (1, 2, 3):
        after[k, k:] = data[:-k]
    solid_before = np.zeros(len(data), bool)
    solid_before[1:] = solid[:-1]
    wide = after[1] >= 0x80
    solid_before &= ~wide | (after[2] >= 0xC3) | ((after[2] < 0xC0) & ((after[3] < 0xE1) | (after[3] > 0xE3)))
    cut = space & solid_before
    cut |= _STOPS[data] & _ALNUM[after[1]]
    cut[at[:-1][np.diff(at) > 0]] = True
    return np.flatnonzero(cut)


class TextEncoder:
    """Turns texts into token ids; ``most`` bounds the stretches it remembers, not what it encodes."""

    def __init__(self, tokenizer: Tokenizer, most: int = 1_500_000):
        self.tokenizer, self.most = tokenizer, most
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.first, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, keys: np.ndarray, stretches: list[str]) -> None:
        """Tokenise new stretches and merge them into the table."""
        parts = (stretches[i:i + TOGETHER] for i in range(0, len(stretches), TOGETHER))
        ids = [x.ids for part in parts for x in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(size.sum()))
        first = len(self.ids) + np.cumsum(size) - size
        place = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, place, keys)
        self.first, self.size = np.insert(self.first, place, first), np.insert(self.size, place, size)
        self.ids = np.concatenate([self.ids, flat])

    def encode(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and where each text's ids start (with the end as the last entry)."""
        starts = cuts(data, at)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(at), np.int64)
        which, key = pd.factorize(hashes(data, starts, _CODES))
        where = np.empty(len(key), np.int64)
        where[which[::-1]] = np.arange(len(which))[::-1]
        order = np.argsort(key)
        key, where = key[order], where[order]
        which = np.argsort(order)[which]
        if len(self.keys) > self.most:
            self.forget()
        place = np.minimum(np.searchsorted(self.keys, key), max(len(self.keys) - 1, 0))
        new = self.keys[place] != key if len(self.keys) else np.ones(len(key), bool)
        if new.any():
            ends = np.append(starts[1:], len(data))
            raw = data.tobytes()
            self.learn(key[new], [raw[starts[i]:ends[i]].decode("utf-8", "replace") for i in where[new]])
            place = np.searchsorted(self.keys, key)
        size = self.size[place][which]
        out_at = np.concatenate([[0], np.cumsum(size)])
        take = np.arange(out_at[-1]) + np.repeat(self.first[place][which] - out_at[:-1], size)
        return self.ids[take], out_at[np.searchsorted(starts, at)]


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> TextEncoder:
    """The worker's encoder for one vocabulary (the JSON text of a tokenizers file)."""
    return TextEncoder(Tokenizer.from_str(vocabulary))
