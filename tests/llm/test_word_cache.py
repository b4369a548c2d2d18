from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from platequant.llm.token_ids import WordCache


def _look_up(cache, words):
    """Return the lookup results and the words that missed the cache and had to be encoded."""
    misses = []

    def encode(uncached_words):
        misses.extend(uncached_words)
        return (2 * word for word in uncached_words)

    return cache.ids_of(pa.array(words, pa.binary()), encode).to_pylist(), misses


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.lists(st.text("ab", max_size=3).map(str.encode), unique=True)),
    st.sampled_from([1, 50, 10_000]),
)
def test_returns_correct_ids_regardless_of_eviction(batches, max_bytes):
    cache = WordCache(max_bytes)
    for words in batches:
        assert _look_up(cache, words)[0] == [2 * word for word in words]


def test_retains_hot_words_and_evicts_cold_words():
    cache = WordCache(200)
    misses_per_lookup = [_look_up(cache, [b"the", b"rare%d" % i])[1] for i in range(50)]
    assert sum(b"the" in misses for misses in misses_per_lookup) == 1
    assert _look_up(cache, [b"rare0", b"rare49"])[1] == [b"rare0"]
