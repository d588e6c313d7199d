import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import shingles, spaced_words
from tickloom.llm.sketches import hash_shingles
from tickloom.llm.words import as_lists, split_words

TEXTS = st.lists(
    st.text("aAbÉé \t\n\x0b\x1c\xa0😀", max_size=30), min_size=1, max_size=6
)


@given(TEXTS)
def test_split_words_on_sliced_array_matches_regex(texts):
    words = split_words(pa.array(["not wanted", *texts])[1:])
    assert as_lists(words.values, words.offsets).to_pylist() == list(
        map(spaced_words, texts)
    )


@given(TEXTS, st.integers(1, 5))
def test_hash_shingles_preserves_set_and_intersection_sizes(texts, size):
    hashes, offsets = hash_shingles(pa.array(texts), size)
    hashed = [set(text_hashes) for text_hashes in np.split(hashes, offsets[1:-1])]
    raw = [shingles(text, size) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, raw))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in raw for b in raw
    ]
