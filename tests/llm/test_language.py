"""Piece probabilities of whole words against sums over all their segmentations."""

import math
import random

import numpy as np

from callboard.llm.language import LanguageModel, PieceTrie


def made_up_model(pieces, seed=1):
    pick = np.random.default_rng(seed)
    model = LanguageModel(pieces, ["x", "y"], np.zeros((1, 2)))
    model.__setstate__(model.__getstate__())
    model.chance = np.zeros((model.trie.size, 2))
    model.chance[model.trie.piece_nodes] = pick.dirichlet(np.full(len(pieces), 0.3), 2).T + 1e-9
    return model, {p: model.chance[n] for p, n in zip(pieces, model.trie.piece_nodes)}


def log_sum(raw, chance):
    """Log of the summed probability of every way to cut ``raw`` into pieces."""
    sums = [[0.0, 0.0]]
    for end in range(1, len(raw) + 1):
        ways = [[sums[s][k] + math.log(chance[raw[s:end]][k]) for s in range(end) if raw[s:end] in chance] for k in (0, 1)]
        sums.append([max(w) + math.log(sum(math.exp(x - max(w)) for x in w)) for w in ways])
    return sums[-1]


def test_long_words_sum_over_all_segmentations():
    pick = random.Random(3)
    pieces = sorted({bytes([b]) for b in range(256)} | {"語".encode(), "日本".encode(), b"ab", b"aba", b"bab" * 10, b"c" * 32})
    model, chance = made_up_model(pieces)
    words = ["".join(pick.choices(["a", "b", "ab", "c", "日", "本", "語", "é"], k=n)) for n in (1, 5, 40, 100, 300)] + ["ab" * 500, "c" * 100, "b" * 33]
    got = model.word_scores(words)
    assert np.allclose(got, [log_sum(w.encode(), chance) for w in words], rtol=1e-9)


def test_a_million_letters_without_a_break():
    model, _ = made_up_model([bytes([b]) for b in range(256)] + ["日本".encode()])
    assert np.isfinite(model.word_scores(["日本語" * 350_000])).all()


def test_expected_uses_are_the_slope_of_the_log_probability():
    model, _ = made_up_model([bytes([b]) for b in range(97, 100)] + [b"ab", b"abc", b"ca"])
    trie, chance = model.trie, model.chance[:, 0]
    for word in (b"abcab", b"abcabcaacab" * 9):
        letters = trie.spell([word], len(word))
        used = trie.expected(letters, np.array([3.0]), chance)
        for node in trie.piece_nodes:
            near = [chance.copy(), chance.copy()]
            near[0][node] *= 1 + 1e-6
            near[1][node] *= 1 - 1e-6
            up, down = (np.log(a[-1, 0, 0]) + s[-1, 0, 0] for a, s in (trie.forward(letters, c[:, None]) for c in near))
            assert math.isclose(used[node], 3 * (up - down) / 2e-6, rel_tol=1e-4, abs_tol=1e-4)


def test_parts_end_where_no_piece_reaches_across():
    trie = PieceTrie([b"a", b"b", b"ab", b"bb"])
    assert trie.parts("ab" * 20) == [b"ab"] * 20
    assert trie.parts("b" * 40) == [b"b" * 40]
