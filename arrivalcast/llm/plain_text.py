"""Tokenize texts into lowercase words without punctuation, and hash the words.

Each batch is processed as a single byte array, so the cost is independent of the number of distinct words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from arrivalcast.llm.ragged import (
    from_strings,
    lengths_to_offsets,
    concat_ranges,
    string_hashes,
)

# This byte never occurs in valid UTF-8. It is appended to each text, then mapped to NUL as whitespace is mapped to spaces.
_TEXT_TERMINATOR = b"\xff"
_NORMALIZATION_TABLE = bytes.maketrans(
    b"\t\n\v\f\r" + _TEXT_TERMINATOR, b"     \0"
).lower()
_PUNCTUATION = bytes(
    code
    for code in range(128)
    if not (bytes([code]).isalnum() or bytes([code]).isspace())
)
_UTF8_CHAR_MASKS = np.repeat(
    np.uint32([0xFFFF, 0xFFFFFF, 0xFFFFFFFF]), [0xE0, 0x10, 0x10]
)
_WORDS_PER_BATCH = 2**15


@dataclass(frozen=True)
class NormalizedWords:
    """Words as byte ranges (``starts``, ``sizes``) of ``content``. ``offsets`` indexes the first word of each text."""

    content: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def letters(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of all words, without separators, and the word offsets."""
        return self.content[self.content > ord(" ")], lengths_to_offsets(self.sizes)

    def hashes(self) -> np.ndarray:
        """Return each word's XXH3 hash, matching ``string_hashes``. Words of up to 16 bytes use a NumPy fast path."""
        hashes = np.empty(len(self.sizes), np.uint64)
        for offset in range(0, len(hashes), _WORDS_PER_BATCH):
            batch_hashes, starts, sizes = (
                x[offset : offset + _WORDS_PER_BATCH]
                for x in (hashes, self.starts, self.sizes)
            )
            for min_size, max_size, hash_fn in (
                (1, 3, _tiny_hashes),
                (4, 8, _short_hashes),
                (9, 16, _medium_hashes),
            ):
                indices = np.flatnonzero((sizes >= min_size) & (sizes <= max_size))
                batch_hashes[indices] = hash_fn(
                    self.content, starts.take(indices), sizes.take(indices)
                )
        long_indices = np.flatnonzero(self.sizes > 16)
        hashes[long_indices] = _long_hashes(
            self.content, self.starts[long_indices], self.sizes[long_indices]
        )
        return hashes


def tokenize_normalized(texts: pa.Array) -> NormalizedWords:
    """Split texts on ASCII whitespace into lowercase words, stripping non-alphanumeric characters."""
    joined = bytearray(_TEXT_TERMINATOR).join(
        [*texts.cast(pa.large_binary()).to_numpy(False), b""]
    )
    content = np.frombuffer(
        bytes(_normalize_non_ascii(joined)).translate(
            _NORMALIZATION_TABLE, _PUNCTUATION
        ),
        np.uint8,
    )
    separator_positions = np.flatnonzero(content <= ord(" "))
    sizes = np.diff(separator_positions, prepend=-1) - 1
    ends = separator_positions[sizes > 0]
    sizes = sizes[sizes > 0]
    offsets = np.searchsorted(ends, np.flatnonzero(content == 0), "right")
    return NormalizedWords(content, ends - sizes, sizes, np.concatenate([[0], offsets]))


def _normalize_non_ascii(text: bytearray) -> bytearray:
    """Lowercase non-ASCII characters and replace those that are not word characters with periods."""
    text += b"..."
    content = np.frombuffer(text, np.uint8)
    positions = np.flatnonzero((content >= 0xC0) & (content != ord(_TEXT_TERMINATOR)))
    encoded = pa.array(
        _read_little_endian(content, positions, 4)
        & _UTF8_CHAR_MASKS.take(content.take(positions))
    ).dictionary_encode()
    chars = pa.array(
        encoded.dictionary.to_numpy().astype("<u4").view("S4").tolist(), pa.string()
    )
    lowered = pc.utf8_lower(chars)
    normalized = pc.if_else(
        pc.utf8_is_alnum(lowered),
        lowered,
        pc.replace_substring_regex(lowered, r"[^\pL\pM\pN]", ""),
    )
    (normalized_bytes, offsets), original_sizes = (
        from_strings(normalized),
        pc.binary_length(chars).to_numpy(),
    )
    sizes = np.diff(offsets)
    codes = encoded.indices.to_numpy()
    changed = np.flatnonzero(
        (
            pc.not_equal(chars, normalized).to_numpy(False) & (sizes <= original_sizes)
        ).take(codes)
    )
    positions = positions[changed]
    codes = codes[changed]
    content[concat_ranges(positions, original_sizes[codes])] = ord(".")
    content[concat_ranges(positions, sizes[codes])] = normalized_bytes[
        concat_ranges(offsets[codes], sizes[codes])
    ]
    for i in np.flatnonzero(sizes > original_sizes):
        text = text.replace(chars[i].as_py().encode(), normalized[i].as_py().encode())
    return text


def _read_little_endian(
    content: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Read an unsigned little-endian integer of ``size`` bytes at each byte offset."""
    return np.ndarray(
        max(len(content) - size + 1, 0), f"<u{size}", content, strides=(1,)
    )[offsets]


def _tiny_hashes(
    content: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    first, middle, last = (
        content.take(starts + offset).astype(np.uint32)
        for offset in (0, sizes >> 1, sizes - 1)
    )
    mixed = (
        last | sizes.astype(np.uint32) << 8 | first << 16 | middle << 24
    ) ^ 0x87275A9B
    mixed = mixed.astype(np.uint64) * 0xC2B2AE3D27D4EB4F
    mixed = (mixed ^ mixed >> 29) * 0x165667B19E3779F9
    return mixed ^ mixed >> 32


def _short_hashes(
    content: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    head = _read_little_endian(content, starts, 4)
    tail = _read_little_endian(content, starts + sizes - 4, 4)
    mixed = (head.astype(np.uint64) << 32 | tail) ^ 0xC73AB174C5ECD5A2
    mixed = (
        mixed ^ (mixed << 49 | mixed >> 15) ^ (mixed << 24 | mixed >> 40)
    ) * 0x9FB21C651E98DF25
    mixed = (mixed ^ ((mixed >> 35) + sizes.view(np.uint64))) * 0x9FB21C651E98DF25
    return mixed ^ mixed >> 28


def _medium_hashes(
    content: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    head = _read_little_endian(content, starts, 8) ^ 0x6782737BEA4239B9
    tail = _read_little_endian(content, starts + sizes - 8, 8) ^ 0xAF56BC3B0996523A
    mixed = (
        sizes.view(np.uint64)
        + head.byteswap()
        + tail
        + (head * tail ^ _multiply_high(head, tail))
    )
    mixed = (mixed ^ mixed >> 37) * 0x165667919E3779F9
    return mixed ^ mixed >> 32


def _long_hashes(
    content: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    offsets = np.concatenate([[0], np.column_stack([starts, starts + sizes]).ravel()])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    gaps_and_words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return string_hashes(gaps_and_words.take(np.arange(1, len(gaps_and_words), 2)))


def _multiply_high(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the high 64 bits of each 128-bit product."""
    x_low = x & 0xFFFFFFFF
    x_high = x >> 32
    y_low = y & 0xFFFFFFFF
    y_high = y >> 32
    cross = x_high * y_low + (x_low * y_low >> 32)
    return (
        x_high * y_high
        + (cross >> 32)
        + (((cross & 0xFFFFFFFF) + x_low * y_high) >> 32)
    )
