"""Test the BPE encoder and decoder against the sentencepiece library."""

import hashlib
import struct
from dataclasses import replace

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from arrivalcast.errors import ModelError, VerificationError
from arrivalcast.llm.piece_model import PieceModel
from arrivalcast.llm.queries import piece_digests, load_production_tokenizer
from arrivalcast.llm.ragged import from_lists, to_lists
from arrivalcast.llm.sentence_pieces import PieceCodec, decode, encode
from arrivalcast.sources.tables import create_stats_table
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df_with_ids,
    prose,
    read_table_rows,
    with_conflicting_columns,
)

MODEL = load_production_tokenizer()

# Later protobuf fields override earlier ones, so appending these bytes changes individual model settings.
SQUEEZING = b"\x1a\x02\x20\x01"
UNPREFIXED = b"\x1a\x02\x18\x00"
UNIGRAM = b"\x12\x02\x18\x01"
MODEL_WITHOUT_BYTE_PIECES = MODEL.content.replace(
    b"\x15\x00\x00\x00\x00\x18\x06", b"\x15\x00\x00\x00\x00\x18\x03"
)
MODEL_VARIANTS = {
    "as it is": MODEL.content,
    "squeezing spaces": MODEL.content + SQUEEZING,
    "without a prefix": MODEL.content + UNPREFIXED,
    "without byte pieces": MODEL_WITHOUT_BYTE_PIECES + b"\x12\x03\x98\x02\x00",
}
CODECS = {
    name: PieceCodec(PieceModel.parse(content))
    for name, content in MODEL_VARIANTS.items()
}
REFERENCE_PROCESSORS = {
    name: sentencepiece.SentencePieceProcessor(model_proto=content)
    for name, content in MODEL_VARIANTS.items()
}
REFERENCE_PROCESSOR = REFERENCE_PROCESSORS["as it is"]

TEXT_BATCHES = st.lists(
    st.text() | st.text("aeinrst  ▁.=-\r\n😀é\U0010ffff", max_size=80),
    min_size=1,
    max_size=5,
)
IDS = st.lists(
    st.lists(st.integers(0, 300) | st.just(28705) | st.integers(0, 31999)),
    min_size=1,
    max_size=5,
)
many_examples = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@pytest.mark.parametrize("variant", MODEL_VARIANTS)
@many_examples
@given(texts=TEXT_BATCHES)
def test_encode_matches_sentencepiece(variant, texts):
    ids = to_lists(*CODECS[variant].encode(pa.array(texts), with_ends=True))
    assert ids.to_pylist() == [
        REFERENCE_PROCESSORS[variant].encode(text, add_bos=True, add_eos=True)
        for text in texts
    ]


@pytest.mark.parametrize("variant", MODEL_VARIANTS)
@many_examples
@given(rows=IDS)
def test_decode_matches_sentencepiece(variant, rows):
    decoded = CODECS[variant].decode(*from_lists(pa.array(rows, pa.list_(pa.int32()))))
    assert decoded == [
        REFERENCE_PROCESSORS[variant].decode(row) if row else "" for row in rows
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_document_digests_match_sentencepiece(spark, text_dirs, kind):
    expected = []
    for document in read_table_rows(text_dirs[kind], "documents"):
        ids = REFERENCE_PROCESSOR.encode(
            document["text"] or "", add_bos=True, add_eos=True
        )
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            REFERENCE_PROCESSOR.decode(ids).encode(),
        )
        expected.append(
            (
                document["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(piece_digests(spark, text_dirs[kind]), expected)


@pytest.mark.side_by_side
def test_round_trip_preserves_long_texts_and_duplicate_rows(spark):
    texts = [text for text in EDGE_CASE_TEXTS if "▁" not in (text or "")] + [
        prose(1, 400_000)
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    docs = with_conflicting_columns(
        make_documents_df_with_ids(spark, rows), "IDS", "decoded"
    )
    encoded_df = encode(docs, MODEL, keep=docs.columns, with_ends=False, check_every=1)
    assert_same_rows(
        decode(encoded_df, MODEL).select("doc_id", "decoded"),
        [(doc_id, text or "") for doc_id, text in rows],
    )


def test_decodes_null_and_out_of_vocabulary_ids(spark):
    ids_df = create_stats_table(
        spark, [(None,), ([],), ([264, None, 99_999],)], "ids array<int>"
    )
    assert_same_rows(decode(ids_df, MODEL).select("decoded"), [("",), ("",), ("a ⁇ ",)])


def test_mismatch_with_sentencepiece_raises_verification_error():
    codec = PieceCodec(replace(MODEL, scores=[-score for score in MODEL.scores]))
    texts = pa.array([prose(2)])
    with pytest.raises(VerificationError, match="merges a stretch"):
        codec.encode(texts, True)
    codec = PieceCodec(replace(MODEL, dummy_prefix=False))
    with pytest.raises(VerificationError, match="encodes a text"):
        codec.check(texts, to_lists(*codec.encode(texts, True)), True)


def test_unsupported_or_missing_model_raises_model_error(tmp_path):
    with pytest.raises(ModelError, match="not of the merge type"):
        PieceModel.parse(MODEL.content + UNIGRAM)
    with pytest.raises(ModelError, match="no readable"):
        PieceModel.load(str(tmp_path / "absent.model"))
