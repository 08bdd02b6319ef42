"""Boolean trigram queries: which three-character strings a text must hold for a pattern to match."""

from __future__ import annotations

from re import _constants as op
from re import _parser as parser

#: Strings that one stretch of a pattern may stand for before it counts as free text.
MAX_STRINGS = 64


def trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i : i + 3] for i in range(len(text) - 2))


def _strings(item: tuple) -> tuple[set[str] | None, bool]:
    """All texts an item of a parsed pattern matches, None if they aren't few; and whether more of it may follow."""
    code, value = item
    if code is op.LITERAL:
        return {chr(value).lower()}, False
    if code is op.IN and all(c is op.LITERAL for c, _ in value):
        return {chr(v).lower() for _, v in value}, False
    if code in (op.AT, op.ASSERT, op.ASSERT_NOT):
        return {""}, False
    if code is op.SUBPATTERN:
        return _joined(value[-1]), False
    if code is op.BRANCH:
        options = [_joined(x) for x in value[1]]
        return None if None in options else set().union(*options), False
    if code in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
        least, most, part = value
        once = _joined(part)
        if once is not None and most == 1:
            return once | {""} if least == 0 else once, False
        return (once, True) if once is not None and least else (None, False)
    return None, False


def _joined(items) -> set[str] | None:
    texts = {""}
    for item in items:
        more, open_end = _strings(item)
        if more is None or open_end or len(texts) * len(more) > MAX_STRINGS:
            return None
        texts = {a + b for a in texts for b in more}
    return texts


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of trigrams, all small letters: a match holds every trigram of at least one of them.

    Of the pattern's literal stretches the one with the longest shortest text
    is taken. No alternative at all means that nothing is mandatory.
    """
    stretches, texts = [], {""}
    for item in parser.parse(pattern):
        more, open_end = _strings(item)
        if more is None or len(texts) * len(more) > MAX_STRINGS:
            stretches.append(texts)
            texts = {""}
        else:
            texts = {a + b for a in texts for b in more}
            if open_end:
                stretches.append(texts)
                texts = {""}
    best = max([*stretches, texts], key=lambda ts: min(map(len, ts)))
    if min(map(len, best)) < 3:
        return []
    found = {trigrams(t) for t in best}
    return sorted((f for f in found if not any(g < f for g in found)), key=sorted)
