"""Tests for Wu-Manber matching when many patterns share a hash bucket. The question patterns are synthetic."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.wu_manber import PatternSet

COMMON_PREFIX = b" which of the following is "
prefixed_patterns = st.text("ab\x00é", max_size=4).map(
    lambda suffix: COMMON_PREFIX + suffix.encode()
)


def make_pattern_set(patterns: list[bytes]) -> PatternSet:
    offsets = lengths_to_offsets(np.array([len(pattern) for pattern in patterns]))
    return PatternSet(b"".join(patterns), offsets[:-1], offsets[1:])


@settings(deadline=None)
@given(
    st.lists(prefixed_patterns, min_size=20, max_size=60),
    st.lists(prefixed_patterns, max_size=6).map(b"".join),
)
def test_finds_all_matches_in_large_bucket(extra_patterns, text):
    patterns = [COMMON_PREFIX, *extra_patterns]
    expected = [
        (position, pattern_id)
        for position in range(len(text))
        for pattern_id, pattern in enumerate(patterns)
        if text.startswith(pattern, position)
    ]
    assert sorted(zip(*make_pattern_set(patterns).find(text))) == expected


def test_common_prefix_does_not_trigger_full_bucket_scan(monkeypatch):
    patterns = make_pattern_set(
        [COMMON_PREFIX, *[COMMON_PREFIX + b"%d " % i for i in range(10_000)]]
    )
    compared, original_method = [], patterns._spelling
    monkeypatch.setattr(
        patterns,
        "_spelling",
        lambda pattern: compared.append(pattern) or original_method(pattern),
    )
    assert sorted(patterns.find(COMMON_PREFIX + b"4711 ")[1]) == [0, 4712]
    assert len(compared) < 200
