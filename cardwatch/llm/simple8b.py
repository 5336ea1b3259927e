"""Simple-8b coding of ids in 64-bit words.

The top four bits of a word select how many ids the other 60 bits hold and how
wide each is.  An id of more than 60 bits takes two words: the escape word has
its low 60 bits, the one after it the rest, so that every word can be read
without looking at its neighbours' selectors.  Ids are coded in blocks, and a
table says at which word each block starts: any block can be read alone.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
# (ids in a word, bits of each) by selector; 0 and 15 are the two words of an escaped id.
LAYOUTS = [(0, 60), (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15),
           (3, 20), (2, 30), (1, 60), (1, 4)]
_COUNT = np.array([n for n, _ in LAYOUTS])
_LOW60 = np.uint64((1 << 60) - 1)


def _bits(ids: np.ndarray) -> np.ndarray:
    """Bits that each id needs; the halves of an id are exact as floating-point numbers."""
    high = ids >> np.uint64(32)
    low = np.frexp((ids & np.uint64(0xFFFFFFFF)).astype(float))[1]
    return np.where(high > 0, np.frexp(high.astype(float))[1] + 32, low).astype(np.uint8)


def encode(ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code many lists of ids at once; list i is ``ids[at[i]:at[i + 1]]``.

    Returns all words, where each list's words start, where each block's words
    start (counted from its list's first word), and where each list's blocks start.
    """
    size = np.diff(at)
    n_blocks = -(-size // BLOCK)
    block_at = np.concatenate([[0], np.cumsum(n_blocks)])
    owner = np.repeat(np.arange(len(size)), n_blocks)
    number = np.arange(len(owner)) - block_at[owner]
    length = np.minimum(size[owner] - number * BLOCK, BLOCK)
    within = np.arange(len(ids)) - np.repeat(at[:-1], size)
    row, column = np.repeat(block_at[:-1], size) + within // BLOCK, within % BLOCK
    table = np.zeros((len(owner), BLOCK + 64), np.uint64)
    table[row, column] = ids
    widest = [np.zeros(table.shape, np.uint8)]  # widest[k][b, i]: the most bits among 2^k ids from i
    widest[0][row, column] = _bits(ids)
    for k in range(5):
        widest.append(widest[-1].copy())
        np.maximum(widest[-2][:, :-(1 << k)], widest[-2][:, 1 << k:], out=widest[-1][:, :-(1 << k)])
    choice = np.zeros((len(owner), BLOCK), np.uint8)  # the selector of a word that starts at each place
    for s in range(14, 0, -1):
        n, width = LAYOUTS[s]
        k = n.bit_length() - 1
        most = np.maximum(widest[k][:, :BLOCK], widest[k][:, n - (1 << k):][:, :BLOCK])
        np.copyto(choice, np.uint8(s), where=most <= width)
    starts = np.zeros(choice.shape, bool)
    block, place = np.arange(len(owner)), np.zeros(len(owner), np.int64)
    while len(block):  # one word further in every block that has ids left
        starts[block, place] = True
        place = place + np.maximum(_COUNT[choice[block, place]], 1)
        more = place < length[block]
        block, place = block[more], place[more]
    block, place = np.nonzero(starts)
    selector = choice[block, place]
    words = selector.astype(np.uint64) << np.uint64(60)
    for s, (n, width) in enumerate(LAYOUTS[1:15], 1):
        own = np.flatnonzero(selector == s)
        for j in range(n):
            words[own] |= table[block[own], place[own] + j] << np.uint64(j * width)
    escaped = np.flatnonzero(selector == 0)
    big = table[block[escaped], place[escaped]]
    words[escaped] = big & _LOW60
    words = np.insert(words, escaped + 1, (np.uint64(15) << np.uint64(60)) | (big >> np.uint64(60)))
    per_block = np.bincount(block, minlength=len(owner)) + np.bincount(block[escaped], minlength=len(owner))
    word_at = np.concatenate([[0], np.cumsum(per_block)])
    list_at = word_at[block_at]
    return words, list_at, word_at[:-1] - list_at[owner], block_at


def decode(words: np.ndarray, blocks: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The ids of consecutive blocks, from their words, the word at which each block starts, and the ids in each."""
    selector = (words >> np.uint64(60)).astype(np.uint8)
    count = _COUNT[selector]
    before = np.cumsum(count) - count
    block = np.repeat(np.arange(len(blocks)), np.diff(blocks, append=len(words)))
    width_of_row = BLOCK + 64  # a block's last word may have room left
    place = block * width_of_row + before - before[blocks][block]
    table = np.zeros(len(blocks) * width_of_row, np.uint64)
    for s in range(1, 16):
        own = np.flatnonzero(selector == s)
        n, width = LAYOUTS[s]
        mask = np.uint64((1 << width) - 1)
        for j in range(n if len(own) else 0):
            value = (words[own] >> np.uint64(j * width)) & mask
            if s == 15:
                value = (value << np.uint64(60)) | (words[own - 1] & _LOW60)
            table[place[own] + j] = value
    return table.reshape(-1, width_of_row)[np.arange(width_of_row) < length[:, None]]


def block_lengths(size: np.ndarray) -> np.ndarray:
    """How many ids the blocks of lists of these sizes hold, in order."""
    n = -(-size // BLOCK)
    number = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return np.minimum(np.repeat(size, n) - number * BLOCK, BLOCK)
