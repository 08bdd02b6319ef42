"""Words as pointers into the bytes of an Arrow text column, found and sorted without making a Python object of any."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: A-Z in small letters, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: What the first n of eight bytes leave of a number that begins with them.
FIRST_BYTES = np.array([(1 << 64) - (1 << 8 * (8 - n)) for n in range(9)], np.uint64)


class Words:
    """The maximal runs of word bytes in a text column; NULL texts have none.

    ``data`` holds the bytes of all texts; word ``i`` stands at
    ``data[starts[i]:ends[i]]`` in text ``rows[i]``.
    """

    def __init__(self, texts: pa.Array, in_word: np.ndarray, lower: bool = False):
        texts = texts.fill_null("").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.bounds = offsets - offsets[0]
        self.data = np.zeros(len(data) + 8, np.uint8)  # eight bytes can be read from any place
        self.data[: len(data)] = LOWER[data] if lower else data
        inside = in_word[data]
        begins, finishes = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        finishes[:-1] &= ~inside[1:]
        # a word never spans two texts
        edges = np.unique(self.bounds[1:-1])
        edges = edges[(edges > 0) & (edges < len(data))]
        begins[edges] = inside[edges]
        finishes[edges - 1] = inside[edges - 1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
        #: The first word of every text, and the number of all words.
        self.firsts = np.searchsorted(self.starts, self.bounds)
        self.rows = np.repeat(np.arange(len(texts)), np.diff(self.firsts))

    def eight_bytes(self, word: np.ndarray, skip: int) -> np.ndarray:
        """Bytes ``skip`` to ``skip + 8`` of words as numbers that sort like them, zeros after a word's end."""
        numbers = np.ndarray(len(self.data) - 7, ">u8", self.data, strides=(1,))
        at = self.starts[word] + skip
        return numbers[at].astype(np.uint64) & FIRST_BYTES[np.minimum(self.ends[word] - at, 8)]

    def sorted(self) -> tuple[np.ndarray, np.ndarray]:
        """The words' numbers in byte order, and True where a word differs from the one before.

        A multikey quicksort whose characters are eight bytes wide: each pass
        sorts only the slices of words that were equal so far and go on.
        """
        key = self.eight_bytes(np.arange(len(self.starts)), 0)
        order = np.argsort(key)
        key = key[order]
        new = np.ones(len(order), bool)
        new[1:] = key[1:] != key[:-1]
        left, skip = np.arange(len(order)), 0
        while True:
            single = new[left] & np.append(new, True)[left + 1]
            left = left[(key & np.uint64(255) != 0) & ~single]
            if not len(left):
                return order, new
            skip += 8
            run, words = np.cumsum(new[left]), order[left]
            key = self.eight_bytes(words, skip)
            within = np.lexsort((key, run))
            order[left], key = words[within], key[within]
            new[left[1:]] |= key[1:] != key[:-1]

    def texts(self, word: np.ndarray) -> pa.Array:
        """The numbered words as a text column."""
        sizes = self.ends[word] - self.starts[word]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        places = np.arange(offsets[-1]) + np.repeat(self.starts[word] - offsets[:-1], sizes)
        return pa.LargeStringArray.from_buffers(len(word), pa.py_buffer(offsets), pa.py_buffer(self.data[places])).cast(pa.string())
