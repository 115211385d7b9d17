"""Test byte-level batch tokenization against a per-word reference implementation. All texts are synthetic."""

import random
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from hypothesis import example, given, settings
from hypothesis import strategies as st

from arrivalcast.llm.plain_text import tokenize_normalized


def assert_matches_per_word_reference(texts: pa.Array) -> None:
    expected = []
    for words in pc.ascii_split_whitespace(pc.utf8_lower(texts)):
        stripped = pc.replace_substring_regex(words.values, r"[^\pL\pM\pN]+", "")
        tokens = pc.if_else(
            pc.utf8_is_alnum(words.values), words.values, stripped
        ).to_pylist()
        expected.append([word.encode() for word in tokens if word])
    actual, tokens = tokenize_normalized(texts), [
        word for words in expected for word in words
    ]
    token_bytes, offsets = actual.letters()
    assert actual.lengths.tolist() == list(map(len, expected))
    assert (token_bytes.tobytes(), np.diff(offsets).tolist()) == (
        b"".join(tokens),
        list(map(len, tokens)),
    )
    assert actual.hashes().tolist() == list(map(xxhash.xxh3_64_intdigest, tokens))


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("aZ9., \t\n\v\f\r\0\x1c\x7f\xa0́ÉéßẞİȺΣ—島😀𐐀", max_size=40), max_size=5
    )
)
@example([])
@example(["", "...", ""])
def test_lowercases_words_and_strips_punctuation(texts):
    assert_matches_per_word_reference(pa.array(["before the slice", *texts])[1:])


def test_every_code_point_is_lowercased_or_dropped():
    chars = (
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    )
    assert_matches_per_word_reference(
        pa.array([" ".join(f"a{char}B" for char in chars)], pa.large_string())
    )


def test_hashes_match_xxhash_for_all_word_lengths():
    words = [
        "".join(random.Random(n).choices("az09é島", k=n % 20 + 1)) for n in range(3000)
    ]
    assert_matches_per_word_reference(pa.array([" ".join(words), "x" * 100_000]))
