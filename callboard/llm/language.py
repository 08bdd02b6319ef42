"""Language identification by unigram pieces, summed over all segmentations.

Every language gives each piece of a fixed public vocabulary a probability. A
word's probability in a language is the sum over all ways to cut it into
pieces, which a forward pass over its bytes computes; a text's score is the
product over its words. The piece probabilities are learned by expectation
maximisation over the same segmentations.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.llm.rows import hash_sample, read_table, sample_share, settle

WORD = regex.compile(r"\p{L}+")
#: Bytes of the longest piece.
PIECE_BYTES = 32
#: In long words, probabilities are scaled up again after so many bytes, lest they vanish.
SCALE_EVERY = 8
#: Documents to learn each language from, at most about so many, and rounds of expectation maximisation.
MAX_EXAMPLES = 20_000
ROUNDS = 3
#: Times a piece counts as seen in each language before any text is read.
PRIOR = 0.05
GROUP_CHARS = 4_000_000
MEMO_WORDS = 500_000


def read_pieces(path: str | None = None) -> list[bytes]:
    """The small-letter pieces of a rank file; by default ``byte_bpe_multi_50k.tiktoken`` in TOKENIZER_DIR.

    Leading spaces are cut, and every single byte is a piece, so that any word can be cut up.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        pieces = {base64.b64decode(line.split()[0]).removeprefix(b" ") for line in f if line.strip()}
    small = {p for p in pieces if len(p) <= PIECE_BYTES and regex.fullmatch(rb"[a-z\x80-\xff]+", p)}
    return sorted(small | {bytes([b]) for b in range(256)})


class PieceTrie:
    """The pieces as a table ``child[node, byte]``; node 0 is the root, node -1 (the last row) leads nowhere."""

    def __init__(self, pieces: list[bytes]):
        nodes = {b"": 0}
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        self.symbol = np.zeros(256, np.int64)
        used = sorted({b for p in nodes for b in p})
        self.symbol[used] = np.arange(len(used))
        self.size = len(nodes) + 1
        self.child = np.full((self.size, len(used)), self.size - 1, np.int32)
        for path, node in nodes.items():
            if path:
                self.child[nodes[path[:-1]], self.symbol[path[-1]]] = node
        self.piece_nodes = np.array([nodes[p] for p in pieces])
        self.is_piece = np.zeros(self.size, bool)
        self.is_piece[self.piece_nodes] = True

    def spell(self, parts: list[bytes], length: int) -> np.ndarray:
        return self.symbol[np.frombuffer(b"".join(parts), np.uint8).reshape(-1, length)]

    def steps(self, letters: np.ndarray, start: int) -> Iterator[tuple[int, np.ndarray]]:
        """``(end, node)`` for the stretches that begin at ``start`` and may be pieces."""
        node = np.zeros(len(letters), np.int32)
        for end in range(start + 1, letters.shape[1] + 1):
            node = self.child[node, letters[:, end - 1]]
            if (node == self.size - 1).all():
                return
            yield end, node

    def forward(self, letters: np.ndarray, chance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``[position, part, language]``: the summed probability of all segmentations up to each position.

        It is the product of the first result and the exponential of the second.
        """
        alpha = np.zeros((letters.shape[1] + 1, len(letters), chance.shape[1]))
        scale, total = np.zeros_like(alpha), np.zeros(alpha.shape[1:])
        alpha[0] = 1
        for start in range(letters.shape[1]):
            if start and start % SCALE_EVERY == 0:
                total = total + np.log(alpha[start])
                alpha[start : start + PIECE_BYTES] /= alpha[start].copy()
            scale[start] = total
            for end, node in self.steps(letters, start):
                alpha[end] += alpha[start] * chance[node]
        scale[-1] = total
        return alpha, scale

    def expected(self, letters: np.ndarray, times: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """How often each node's piece is used, over all segmentations of parts seen ``times`` times in one language."""
        alpha, scale = (x[:, :, 0] for x in self.forward(letters, chance[:, None]))
        beta, total = np.zeros_like(alpha), -scale[-1]
        beta[-1] = times / alpha[-1]
        used = np.zeros(self.size)
        for start in range(letters.shape[1] - 1, -1, -1):
            before = alpha[start] * np.exp(scale[start] + total)
            for end, node in self.steps(letters, start):
                onward = chance[node] * beta[end]
                beta[start] += onward
                used += np.bincount(node, before * onward, self.size)
            if start and start % SCALE_EVERY == 0:
                total = total + np.log(beta[start])
                beta[start : start + PIECE_BYTES] /= beta[start].copy()
        return used

    def parts(self, word: str) -> list[bytes]:
        """A word cut where no piece reaches across, so that its probability is the product of its parts'."""
        raw = word.encode()
        if len(raw) <= PIECE_BYTES:
            return [raw]
        letters = np.append(self.symbol[np.frombuffer(raw, np.uint8)], np.zeros(PIECE_BYTES, np.int64))
        node, across = np.zeros(len(raw), np.int32), np.zeros(len(raw) + PIECE_BYTES + 1, np.int64)
        start = np.arange(len(raw))
        for size in range(1, PIECE_BYTES + 1):
            node = self.child[node, letters[start + size - 1]]
            start, node = start[node < self.size - 1], node[node < self.size - 1]
            found = start[self.is_piece[node]]
            across[found + 1] += 1
            across[found + size] -= 1
        cuts = np.flatnonzero(np.cumsum(across)[: len(raw)] == 0).tolist()
        return [raw[a:b] for a, b in zip(cuts, [*cuts[1:], len(raw)])]


def by_length(parts: list[bytes]) -> Iterator[tuple[int, np.ndarray]]:
    """Indexes of the parts of each length, in groups of bounded size."""
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    for length in np.unique(lengths):
        of = np.flatnonzero(lengths == length)
        step = max(1, 640_000 // max(int(length), PIECE_BYTES))
        for i in range(0, len(of), step):
            yield int(length), of[i : i + step]


class LanguageModel:
    def __init__(self, pieces: list[bytes], languages: list[str], chance: np.ndarray):
        self.pieces, self.languages, self.chance = pieces, languages, chance

    def __getstate__(self) -> tuple:
        return self.pieces, self.languages, self.chance

    def __setstate__(self, state: tuple) -> None:
        self.__init__(*state)
        self.trie = PieceTrie(self.pieces)
        self.memo: dict[str, int] = {}
        self.known = np.empty((0, len(self.languages)))

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        parts = [(i, p) for i, w in enumerate(words) for p in self.trie.parts(w)]
        texts = [p for _, p in parts]
        owner = np.array([i for i, _ in parts])
        scores = np.zeros((len(words), len(self.languages)))
        for length, of in by_length(texts):
            letters = self.trie.spell([texts[i] for i in of], length)
            alpha, scale = self.trie.forward(letters, self.chance)
            np.add.at(scores, owner[of], np.log(alpha[-1]) + scale[-1])
        return scores

    def text_scores(self, texts: list[str | None]) -> Iterator[np.ndarray | None]:
        """Log probability of each text in each language; None without a letter."""
        at = 0
        while at < len(texts):
            group, chars = [], 0
            while at < len(texts) and chars < GROUP_CHARS:
                group.append(WORD.findall((texts[at] or "").lower()))
                chars += len(texts[at] or "")
                at += 1
            if len(self.memo) > MEMO_WORDS:
                self.memo, self.known = {}, self.known[:0]
            new = list(set().union(*group).difference(self.memo))
            self.memo.update(zip(new, range(len(self.memo), len(self.memo) + len(new))))
            self.known = np.concatenate([self.known, self.word_scores(new)]) if new else self.known
            for words in group:
                places = np.fromiter(map(self.memo.__getitem__, words), np.int64, len(words))
                yield self.known[places].sum(axis=0) if words else None


def learn_languages(docs: DataFrame, pieces: list[bytes], id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang", max_examples: int = MAX_EXAMPLES, rounds: int = ROUNDS) -> LanguageModel:
    """Piece probabilities of every language in ``docs``; rows with a NULL id, text or language teach nothing.

    A language is learned from all its documents or, if it has more than
    ``max_examples``, from about so many, chosen by a hash of their id; so a rare
    language is learned however large the corpus is. What reaches the driver is one count per language and piece.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    rows = rows.where("id is not null and text is not null and lang is not null")
    large = rows.groupBy("lang").agg(F.count("*").alias("n")).where(F.col("n") > max_examples).collect()
    chosen = rows.where(F.coalesce(*[
        F.when(F.col("lang") == r.lang, hash_sample(F.col("id"), sample_share(r.n, max_examples))) for r in large], F.lit(True)))
    words = settle(
        chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
        .groupBy("lang", "word").agg(F.count("*").alias("times"))
    )
    languages = [r.lang for r in words.select("lang").distinct().orderBy("lang").collect()]
    trie = PieceTrie(pieces)
    chance = np.zeros((trie.size, max(len(languages), 1)))
    chance[trie.piece_nodes] = 1 / len(pieces)
    for _ in range(rounds if languages else 0):
        model = words.sparkSession.sparkContext.broadcast((pieces, languages, chance))
        used = np.zeros_like(chance)
        for r in words.mapInArrow(_piece_counts(model), "lang int, node int, used double").groupBy("lang", "node").agg(
                F.sum("used").alias("used")).toLocalIterator():
            used[r.node, r.lang] = r.used
        chance = np.zeros_like(chance)
        chance[trie.piece_nodes] = used[trie.piece_nodes] + PRIOR
        chance /= chance.sum(axis=0)
        model.unpersist()
    return LanguageModel(pieces, languages, chance)


def _piece_counts(model):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, languages, chance = model.value
        trie, used = PieceTrie(pieces), np.zeros_like(chance)
        for batch in batches:
            column = np.array([languages.index(x) for x in batch["lang"].to_pylist()], np.int64)
            times = batch["times"].to_numpy()
            parts = [(i, p) for i, w in enumerate(batch["word"].to_pylist()) for p in trie.parts(w)]
            for lang in np.unique(column):
                own = [(i, p) for i, p in parts if column[i] == lang]
                texts = [p for _, p in own]
                for length, of in by_length(texts):
                    letters = trie.spell([texts[i] for i in of], length)
                    used[:, lang] += trie.expected(letters, times[[own[i][0] for i in of]].astype(float), chance[:, lang])
        node, lang = np.nonzero(used)
        yield pa.RecordBatch.from_arrays(
            [pa.array(lang.astype(np.int32)), pa.array(node.astype(np.int32)), pa.array(used[node, lang])], ["lang", "node", "used"])

    return count


def identify(text: Column, model: LanguageModel, spark: SparkSession) -> Column:
    """``lang`` and ``score`` of a text column: the likeliest language and its probability among all learned ones.

    Without a letter, or a learned language, the language is ``und`` and the
    score 0. Equal scores go to the language whose name sorts first.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            names, shares = [], []
            for scores in shared.value.text_scores(texts.to_pylist()):
                known = scores is not None and len(scores) > 0
                names.append(shared.value.languages[int(scores.argmax())] if known else "und")
                shares.append(1 / np.exp(scores - scores.max()).sum() if known else 0.0)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(shares, pa.float64())], ["lang", "score"])

    return language(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, folder, "documents")
    model = learn_languages(docs.where(~held_out), read_pieces())
    found = docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), model, spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
