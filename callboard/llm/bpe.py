"""Byte-level BPE encoding and decoding with a public vocabulary.

A text is split into pieces, and the distinct pieces of a batch form a trie.
One depth-first walk finds, for every prefix, the last token of its encoding;
the encoding of a piece is then read backwards from those tokens. Prefixes that
pieces share are encoded once.
"""

from __future__ import annotations

import gc
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from callboard.llm.rows import read_table, row_groups

#: The split rule of byte-level BPE vocabularies of this kind.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: From here on, libraries built for different Unicode versions class some characters differently.
LATER_SCRIPTS = regex.compile("[԰-\U0010ffff]")
LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
#: Bytes of text whose distinct pieces form one trie, and encoded stretches in each half of a worker's memo.
GROUP_BYTES = 500_000
MEMO_PIECES = 150_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: printable ones themselves, others from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def token_bytes(parts: dict) -> dict[int, bytes]:
    """The bytes of every token of a parsed vocabulary file; special tokens as they are written."""
    letters = byte_letters()
    known = {i: bytes(letters[c] for c in t) for t, i in parts["model"]["vocab"].items() if all(c in letters for c in t)}
    return known | {t["id"]: t["content"].encode() for t in parts["added_tokens"]}


class Decoder:
    """Turns token ids back into texts: the bytes of all tokens lie in one array, from which whole batches are gathered."""

    def __init__(self, bytes_of: dict[int, bytes]):
        tokens = [bytes_of.get(i, b"") for i in range(max(bytes_of, default=-1) + 1)]
        self.letters = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.lengths) - self.lengths

    def decode_batch(self, tokens: pa.ListArray) -> list[str]:
        """The text of each list of ids; bytes that are no UTF-8 become replacement characters."""
        ids = tokens.flatten().to_numpy()
        lengths = self.lengths[ids]
        ends = np.append(0, np.cumsum(lengths))
        raw = self.letters[np.repeat(self.starts[ids] - ends[:-1], lengths) + np.arange(ends[-1])].tobytes()
        cuts = ends[np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(tokens), 0).to_numpy()))].tolist()
        return [raw[start:end].decode("utf-8", "replace") for start, end in pairwise(cuts)]


@contextmanager
def no_cycle_search() -> Iterator[None]:
    """Python's search for reference cycles paused; encoding makes none, but so many lists that the search takes a quarter of the time."""
    was_on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_on:
            gc.enable()


class Codec:
    """Encodes texts by a ``tokenizers`` JSON file with a byte-level BPE model."""

    def __init__(self, config: str):
        self.config = config
        self.library: Tokenizer | None = None
        parts = json.loads(config)
        model = parts["model"]
        self.bytes_of = token_bytes(parts)
        added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.added = {t: np.array([i], np.int32).tobytes() for t, i in added.items()}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.token = {b: i for i, b in self.bytes_of.items() if i not in added.values()}
        # every beginning of a token: the token itself if it is one, else -1
        self.openings = {t[:n]: -1 for t in self.token for n in range(1, len(t))} | self.token
        # merges: (left, right) -> its turn; made: token -> (turn, left, right)
        self.merges: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for turn, merge in enumerate(model["merges"]):
            left, right = (model["vocab"][x] for x in (merge if isinstance(merge, list) else merge.split(" ")))
            self.merges[left, right] = turn
            self.made[self.token[self.bytes_of[left] + self.bytes_of[right]]] = (turn, left, right)
        self.edges: dict[int, dict[int, list]] = {1: {}, 2: {}}
        self.apart: dict[tuple[int, int], bool] = {}
        self.memo = dict(self.added)
        self.older: dict[str, bytes] = {}

    def edge(self, token: int, side: int) -> list[tuple[int, float, float]]:
        """The tokens that stood at one end (1 left, 2 right) while ``token`` was merged: id, made in turn, absorbed in turn."""
        if (found := self.edges[side].get(token)) is None:
            found, part, until = [], token, float("inf")
            while part in self.made:
                made = self.made[part]
                found.append((part, made[0], until))
                part, until = made[side], made[0]
            found.append((part, -1, until))
            self.edges[side][token] = found
        return found

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the text of two tokens in turn leaves exactly these two.

        They fail to if, at some turn, the tokens on both sides of the border
        could merge before either was absorbed on its own side. Equal turns go
        to the pair further left.
        """
        xs, ys = self.edge(left, 2), self.edge(right, 1)
        i = j = 0
        while i < len(xs) and j < len(ys):
            (x, x_made, x_until), (y, y_made, y_until) = xs[i], ys[j]
            turn = self.merges.get((x, y))
            if turn is not None and turn < x_until and turn <= y_until:
                return False
            if x_made > y_made:
                i += 1
            else:
                j += 1
        return True

    def walk(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """The encodings of distinct pieces, found by walking their trie depth first.

        Sorted pieces are the trie's leaves in that order: what a piece shares
        with the one before it is the path that stays.
        """
        found: dict[str, bytes] = {}
        path, last, begins = b"", [0], [0]  # last[n]: the last token of the first n bytes of path, begins[n]: where it begins
        open_starts = [[0]]  # of each prefix: where a token may begin that ends further on
        token_of, known = self.openings.get, self.apart.get
        for piece in sorted(pieces):  # code points sort like their UTF-8 bytes
            word = piece.encode()
            shared, most = 0, min(len(path), len(word))
            while shared < most and path[shared] == word[shared]:
                shared += 1
            del last[shared + 1 :], begins[shared + 1 :], open_starts[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                starts, still = open_starts[-1], []
                for n, start in enumerate(starts):
                    token = token_of(word[start:end])
                    if token is None:
                        continue
                    still.append(start)
                    if token < 0:
                        continue
                    if start:
                        pair = last[start], token
                        if (fits := known(pair)) is None:
                            fits = self.apart[pair] = self.stay_apart(*pair)
                        if not fits:
                            continue
                    last.append(token)
                    begins.append(start)
                    still += starts[n + 1 :]
                    break
                still.append(end)
                open_starts.append(still)
            path, ids, end = word, [], len(word)
            while end:
                ids.append(last[end])
                end = begins[end]
            found[piece] = array("i", ids[::-1]).tobytes()
        return found

    def pieces(self, text: str) -> list[str]:
        if text.isascii() or LATER_SCRIPTS.search(text) is None:
            plain_word = text[1:].isalpha() and (text[0] == " " or text[0].isalpha())
            return [text] if plain_word else PIECE.findall(text)
        self.library = self.library or Tokenizer.from_str(self.config)
        return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def learn(self, stretches: set[str]) -> None:
        """Add the encodings of stretches of text, and of their pieces, to the memo."""
        pieces = {s: self.pieces(s) for s in stretches}
        parts = set(chain.from_iterable(pieces.values())).difference(self.memo)
        self.memo.update((p, self.older[p]) for p in parts.intersection(self.older))
        self.memo.update(self.walk(parts.difference(self.older)))
        self.memo.update((s, b"".join(map(self.memo.__getitem__, ps))) for s, ps in pieces.items() if len(ps) != 1)

    def stretches(self, text: str) -> list[str]:
        """``text`` cut before single spaces, where a piece always ends; special tokens stand alone.

        A space with white space after it may belong to a longer piece, so
        such a text stays whole.
        """
        out = []
        for part in self.marks.split(text) if self.marks else [text]:
            if part in self.added or LOOSE_SPACE.search(part):
                out.append(part)
            else:
                first, *rest = part.split(" ")
                out.append(first)
                out.extend([" " + r for r in rest])
        return out

    def encode_batch(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text. A special token written out in a text becomes that token's id."""
        if len(self.memo) > MEMO_PIECES:  # what is still in use comes back from the older half
            self.memo, self.older = dict(self.added), self.memo
        if len(self.apart) > MEMO_PIECES:
            self.apart.clear()
        stretches = [self.stretches(text or "") for text in texts]
        new = set().union(*stretches).difference(self.memo)
        self.memo.update((s, self.older[s]) for s in new.intersection(self.older))
        self.learn(new.difference(self.older))
        return [np.frombuffer(b"".join(map(self.memo.__getitem__, s)), np.int32) for s in stretches]


def read_vocabulary(path: str | None = None) -> str:
    """The text of a vocabulary file; by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode(text: Column, vocabulary: str) -> Column:
    """Token ids of a text column as ARRAY<INT>. NULL and empty texts have no tokens."""

    @F.arrow_udf("array<int>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(vocabulary)  # of this task alone, so that idle workers keep no memory
        for texts, in row_groups(((b,) for b in batches), GROUP_BYTES):
            with no_cycle_search():
                ids = codec.encode_batch(texts.to_pylist())
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))

    return bpe_encode(text)


def decode(tokens: Column, vocabulary: str) -> Column:
    """The text of a column of token ids, special tokens written out. NULL gives the empty text."""

    @F.arrow_udf("string")
    def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(token_bytes(json.loads(vocabulary)))
        for tokens, in row_groups(((b,) for b in batches), GROUP_BYTES):
            yield pa.array(decoder.decode_batch(tokens), pa.string())

    return bpe_decode(tokens)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the token ids and of the decoded text of every document."""
    vocabulary = read_vocabulary()
    docs = read_table(spark, folder, "documents").select("doc_id", encode(F.col("text"), vocabulary).alias("tokens"))
    return docs.select("doc_id", "tokens", decode(F.col("tokens"), vocabulary).alias("decoded")).select(
        "doc_id",
        F.size("tokens").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
