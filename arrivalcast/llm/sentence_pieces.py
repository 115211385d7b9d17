"""SentencePiece encoding and decoding for BPE vocabularies.

Encoding keeps a priority queue of the adjacent symbol pairs that form a piece, and always merges the pair with the
highest score, leftmost first on ties. No merge can span two characters that are never adjacent in any piece, so
texts are split at those boundaries and merging runs once per distinct segment instead of once per occurrence.

Both directions are narrow transformations over Arrow batches: nothing is shuffled, and only the vocabulary is broadcast.
"""

import codecs
import struct
from collections.abc import Sequence
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivalcast.errors import VerificationError
from arrivalcast.functions.sql import quoted
from arrivalcast.llm.batches import SLICE_BYTES, map_texts, prepare_workers
from arrivalcast.llm.piece_model import SPACE_MARK, PieceType, PieceModel
from arrivalcast.llm.ragged import (
    from_lists,
    from_strings,
    lengths_to_offsets,
    concat_ranges,
    to_lists,
)

_SEGMENT_CACHE_SIZE = 2**17
_MAX_CACHED_SEGMENT_LENGTH = 64
_DECODE_ERROR_HANDLER = "arrivalcast.each_bad_byte"

# Appending these protobuf fields to a model file disables its dummy prefix and extra whitespace removal.
_NO_NORMALIZATION_SPEC = b"\x1a\x04\x18\x00\x20\x00"

codecs.register_error(_DECODE_ERROR_HANDLER, lambda error: ("�", error.start + 1))


def encode(
    docs: DataFrame,
    model: PieceModel,
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    with_ends: bool = True,
    with_decoded: bool = False,
    check_every: int = 16,
) -> DataFrame:
    """Tokenize each row's text, returning the ``keep`` columns, ``ids`` and ``n_tokens``.

    ``with_ends`` wraps each text in BOS and EOS ids. A null text is treated as empty and has no other ids; long
    texts are not truncated. ``with_decoded`` adds ``packed_ids``, the ids as little-endian unsigned 32-bit integers,
    and ``decoded``, the round-tripped text. New columns replace ``keep`` columns of the same name. Duplicate rows
    are preserved, and empty input produces empty output.

    The ids of every segment are verified against the sentencepiece library, and a mismatch fails the job. To
    check segment boundaries and decoding as well, the first text of each Arrow batch and every ``check_every``-th
    after it are verified end to end. Use 1 to check all texts and 0 for none; this does not affect the output.
    """
    codec_bc = docs.sparkSession.sparkContext.broadcast(PieceCodec(model))

    def encode_batch(texts: pa.Array) -> list:
        codec = codec_bc.value
        ids, offsets = codec.encode(texts, with_ends)
        id_lists = to_lists(ids, offsets)
        if check_every:
            codec.check(texts[::check_every], id_lists[::check_every], with_ends)
        if not with_decoded:
            return [id_lists, np.diff(offsets)]
        packed = [row.astype("<u4").tobytes() for row in np.split(ids, offsets[1:-1])]
        return [id_lists, np.diff(offsets), packed, codec.decode(ids, offsets)]

    schema = (
        "ids array<int>, n_tokens bigint"
        + ", packed_ids binary, decoded string" * with_decoded
    )
    return map_texts(docs, text, keep, schema, encode_batch)


def decode(
    df: DataFrame, model: PieceModel, *, ids: str = "ids", output: str = "decoded"
) -> DataFrame:
    """Decode each row's token ids into the ``output`` column, replacing it if it exists.

    Null, empty and control ids produce no text, and each byte piece that is not valid UTF-8 decodes to U+FFFD.
    Out-of-vocabulary ids are treated as the unknown piece.
    """
    prepare_workers(df.sparkSession)
    codec_bc = df.sparkSession.sparkContext.broadcast(PieceCodec(model))

    @F.arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        _, offsets = from_lists(id_lists)
        starts = np.flatnonzero(
            np.diff(offsets[:-1] // SLICE_BYTES, prepend=-1)
        ).tolist()
        chunks = (
            id_lists[start:end]
            for start, end in zip(starts, [*starts[1:], len(id_lists)])
        )
        return pa.array(
            [
                text
                for chunk in chunks
                for text in codec_bc.value.decode(*from_lists(chunk))
            ],
            pa.string(),
        )

    return df.withColumn(output, decode_batch(F.array_compact(quoted(ids))))


class PieceCodec:
    """Encodes and decodes one batch at a time. Lookup tables are built lazily on the worker that uses them."""

    def __init__(self, model: PieceModel):
        self.model = model
        self._kinds = np.array(model.kinds, np.uint8)
        self._unknown_id = model.kinds.index(PieceType.UNKNOWN)
        normal_ids = [
            piece_id
            for piece_id, kind in enumerate(model.kinds)
            if kind == PieceType.NORMAL
        ]
        self._costs = {
            model.pieces[piece_id]: -model.scores[piece_id] for piece_id in normal_ids
        }
        self._packed = {
            model.pieces[piece_id]: _packed(piece_id) for piece_id in normal_ids
        }
        self._bytes = {
            int(piece[3:5], 16): _packed(piece_id)
            for piece_id, (piece, kind) in enumerate(zip(model.pieces, model.kinds))
            if kind == PieceType.BYTE
        }

    def encode(self, texts: pa.Array, with_ends: bool) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and per-text offsets."""
        content, text_offsets = from_strings(self._normalized(texts))
        is_boundary = np.ones(len(content) + 1, bool)
        is_boundary[1:-1] = self._separable[
            (content[:-1].astype(np.uint16) << 8) | content[1:]
        ]
        is_boundary[text_offsets] = True
        bounds = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(content)
        )
        dict_encoded = segments.dictionary_encode()
        encode_cached = self._remembered
        codes = dict_encoded.indices.to_numpy()
        packed = [
            (
                encode_cached(segment)
                if len(segment) <= _MAX_CACHED_SEGMENT_LENGTH
                else self._confirmed(segment)
            )
            for segment in dict_encoded.dictionary.to_numpy(False)
        ]
        counts = np.fromiter(map(len, packed), np.int64) // 4
        ids = np.frombuffer(b"".join(packed), "<i4")[
            concat_ranges(lengths_to_offsets(counts)[codes], counts[codes])
        ]
        offsets = lengths_to_offsets(counts[codes])[
            np.searchsorted(bounds, text_offsets)
        ]
        if not self._bytes:
            ids, offsets = self._one_unknown_per_run(ids, offsets)
        if with_ends:
            bos_eos = np.tile([self.model.begin_id, self.model.end_id], len(texts))
            ids = np.insert(ids, np.repeat(offsets, 2)[1:-1], bos_eos)
            offsets = offsets + 2 * np.arange(len(offsets))
        return ids, offsets

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each row of token ids to text."""
        ids = np.where((ids >= 0) & (ids < len(self._kinds)), ids, self._unknown_id)
        content, byte_offsets = from_strings(self._surfaces.take(ids))
        kinds, texts = self._kinds[ids], []
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            is_control = kinds[start:end] == PieceType.CONTROL
            # Byte pieces separated by a control id must not combine into one character.
            bounds = byte_offsets[
                [start, *(start + np.flatnonzero(is_control)), end]
            ].tolist()
            text = "".join(
                str(content[a:b], "utf-8", _DECODE_ERROR_HANDLER)
                for a, b in zip(bounds, bounds[1:])
            )
            texts.append(text[self._added_spaces(ids[start:end][~is_control]) :])
        return texts

    def check(self, texts: pa.Array, ids: pa.ListArray, with_ends: bool) -> None:
        """Raise VerificationError if the ids or their decoded text differ from the sentencepiece library's."""
        expected = [
            self._library.encode(text, add_bos=with_ends, add_eos=with_ends)
            for text in texts.to_pylist()
        ]
        if not ids.equals(pa.array(expected, ids.type)):
            raise VerificationError(
                "the sentencepiece library encodes a text of this batch differently"
            )
        if self.decode(*from_lists(ids)) != [
            self._library.decode(row) for row in expected
        ]:
            raise VerificationError(
                "the sentencepiece library decodes a text of this batch differently"
            )

    def _confirmed(self, segment: str) -> bytes:
        """Encode a segment to packed ids and verify them against the sentencepiece library.

        The library collapses consecutive unknown pieces, which we do later in ``encode``.
        """
        packed = self._merged(segment)
        expected = self._bare_library.encode(segment)
        ids = list(struct.unpack(f"<{len(packed) // 4}i", packed))
        if (
            ids != expected
            and self._one_unknown_per_run(np.array(ids), np.array([0]))[0].tolist()
            != expected
        ):
            raise VerificationError(
                "the sentencepiece library merges a stretch of this batch differently"
            )
        return packed

    def _merged(self, segment: str) -> bytes:
        """Apply BPE merges to one segment and return its packed ids.

        A symbol spans from its start to ``ends[start]``, which is 0 once it is merged into the previous symbol.
        """
        get_cost, size = self._costs.get, len(segment)
        ends = list(range(1, size + 2))
        starts = list(range(-1, size))
        heap = [
            (cost, i, i + 1, i + 2)
            for i in range(size - 1)
            if (cost := get_cost(segment[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, middle, end = heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], starts[end] = end, 0, start
            if (
                start
                and (cost := get_cost(segment[(prev_start := starts[start]) : end]))
                is not None
            ):
                heappush(heap, (cost, prev_start, start, end))
            if (
                end < size
                and (cost := get_cost(segment[start : (next_end := ends[end])]))
                is not None
            ):
                heappush(heap, (cost, start, end, next_end))
        lookup = self._packed.get
        fallback = self._spelled_out
        return b"".join(
            [
                lookup(piece := segment[a:b]) or fallback(piece)
                for a, b in zip(range(size), ends)
                if b
            ]
        )

    def _spelled_out(self, character: str) -> bytes:
        if not self._bytes:
            return _packed(self._unknown_id)
        return b"".join(self._bytes[byte] for byte in character.encode())

    def _one_unknown_per_run(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self._unknown_id) | (ids[:-1] != self._unknown_id)
        keep_mask[offsets] = True
        return ids[keep_mask[:-1]], lengths_to_offsets(keep_mask)[offsets]

    def _normalized(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string())
        if self.model.squeeze_spaces:
            texts = pc.utf8_rtrim(
                pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " "),
                " " + SPACE_MARK,
            )
        if self.model.dummy_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, "")
            )
        return pc.replace_substring(texts, SPACE_MARK, " ")

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces of the decoded text that were not part of the original input."""
        count = 0
        for piece_id in ids[
            : None if self.model.squeeze_spaces else int(self.model.dummy_prefix)
        ]:
            piece = self.model.pieces[piece_id]
            count += piece.startswith(" ")
            if piece != " ":
                break
        return count

    @cached_property
    def _remembered(self):
        return lru_cache(_SEGMENT_CACHE_SIZE)(self._confirmed)

    @cached_property
    def _separable(self) -> np.ndarray:
        """Lookup table by byte pair: true if the second byte starts a character and no piece contains the pair."""
        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = False
        for first, second in {
            pair
            for piece in map(str.encode, self._costs)
            for pair in zip(piece, piece[1:])
        }:
            separable[first, second] = False
        return separable.ravel()

    @cached_property
    def _surfaces(self) -> pa.Array:
        overrides = {
            PieceType.CONTROL: "",
            PieceType.UNKNOWN: self.model.unknown_surface,
        }
        surfaces = [
            (
                bytes.fromhex(piece[3:5])
                if kind == PieceType.BYTE
                else overrides.get(kind, piece).encode()
            )
            for piece, kind in zip(self.model.pieces, self.model.kinds)
        ]
        return pa.array(surfaces, pa.large_binary())

    @cached_property
    def _library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model.content)

    @cached_property
    def _bare_library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(
            model_proto=self.model.content + _NO_NORMALIZATION_SPEC
        )


def _packed(piece_id: int) -> bytes:
    return piece_id.to_bytes(4, "little")
