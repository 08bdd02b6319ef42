"""The noise patterns: worked examples, and the substring guards never change a match."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callboard.functions.noise import NOISE_GUARDS, NOISE_PATTERNS, noise_pattern

# (pattern number, a line it drops, a similar line that no pattern drops)
EXAMPLES = [
    (1, "PLATE STATE: KS", "Plate: unknown"),
    (2, "query ABC/123", "n/a at 12/5"),
    (3, "END OF KDOR RESPONSE", "end of dor response"),
    (4, "a --- b", "a -- b"),
    (5, "code 10-28 **", "10-28 requested"),
    (6, "see LICENSE: X1", "license: none"),
    (7, "note *** alert", "note ** alert"),
    (8, "New Field Event", "field event"),
    (9, "** Event held for 15 minutes", "** Event held for 5 minutes"),
]


def first_match(text):
    for i, p in enumerate(NOISE_PATTERNS, start=1):
        if re.search(p, text):
            return i
    return None


@pytest.mark.parametrize("number,dropped,kept", EXAMPLES)
def test_examples(number, dropped, kept):
    assert first_match(dropped) == number
    assert first_match(kept) is None


def test_spark_agrees_on_examples(spark):
    lines = [d for _, d, _ in EXAMPLES] + [k for _, _, k in EXAMPLES] + ["", "   ", "ÉMOJI 🚑 ***", None]
    df = spark.createDataFrame([(x,) for x in lines], "comm string")
    got = [r[0] for r in df.select(noise_pattern("comm")).collect()]
    assert got == [first_match(x) if x is not None else None for x in lines]


def test_guards_are_necessary():
    for p, g in zip(NOISE_PATTERNS, NOISE_GUARDS):
        for _, dropped, _ in EXAMPLES:
            m = re.search(p, dropped)
            if m:
                assert g in dropped


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ABCDEKLNOPRSTVIF0123456789 -*:/,^abcdefgihlmnorstuv", max_size=40))
def test_guard_holds_for_any_match(text):
    for p, g in zip(NOISE_PATTERNS, NOISE_GUARDS):
        if re.search(p, text):
            assert g in text, (p, text)
