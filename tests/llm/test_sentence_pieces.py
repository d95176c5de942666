from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from spokehouse.llm.tokens.sentence_pieces import (
    SentencePieceCodec,
    decode,
    encode,
    extract_source_texts,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    tokenizer_file,
    with_conflicting_columns,
)

MODEL = "piece_bpe_32k.model"
# Characters that normalization deletes, expands, composes or replaces with spaces.
EDGE_CASE_FRAGMENTS = [*" \t\n\0\1▁aeAéﬁ㍿½¨Ａｶﾞ한🚲̣́ ​　한ﷺ", "  ", "<Ｘ>", "the"]
TEXT_STRATEGY = (
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join) | st.text()
)


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    """Encode a length-delimited Protocol Buffers field."""
    length_groups = [
        len(payload) >> shift & 0x7F
        for shift in range(0, max(len(payload).bit_length(), 1), 7)
    ]
    return (
        bytes(
            [
                field_number << 3 | 2,
                *(group | 0x80 for group in length_groups[:-1]),
                length_groups[-1],
            ]
        )
        + payload
    )


def piece(spelling: str, kind: int = 1) -> bytes:
    return encode_protobuf_field(
        1, encode_protobuf_field(1, spelling.encode()) + bytes([3 << 3, kind])
    )


@cache
def codecs(variant: str) -> tuple[SentencePieceCodec, SentencePieceProcessor]:
    """Build the codec and reference processor for a variant of the base model or a tiny model without byte fallback."""

    def encode_normalizer_spec(rule_name: str, **options: bool) -> bytes:
        normalizer = SentencePieceNormalizer(
            rule_name=rule_name, escape_whitespaces=True, **options
        )
        return encode_protobuf_field(3, normalizer.serialized_normalizer_spec())

    base_model = Path(tokenizer_file(MODEL)).read_bytes()
    nmt_nfkc_spec = encode_normalizer_spec(
        "nmt_nfkc", add_dummy_prefix=True, remove_extra_whitespaces=True
    )
    model = {
        "given": base_model,
        "tidy": base_model + nmt_nfkc_spec,
        "folded": base_model
        + encode_normalizer_spec(
            "nfkc_cf", add_dummy_prefix=False, remove_extra_whitespaces=False
        ),
        "user symbol": base_model + nmt_nfkc_spec + piece("<Ｘ>", kind=4),
        "space last": base_model
        + nmt_nfkc_spec
        + encode_protobuf_field(2, b"\xc0\x01\x01"),
        "unknowns": piece("<unk>", kind=2)
        + b"".join(map(piece, ["▁", "a", "e", "▁the"]))
        + nmt_nfkc_spec,
    }[variant]
    return SentencePieceCodec(model), SentencePieceProcessor(model_proto=model)


@pytest.mark.parametrize(
    "variant", ["given", "tidy", "folded", "user symbol", "space last", "unknowns"]
)
@settings(max_examples=500, deadline=None)
@given(text=TEXT_STRATEGY)
def test_token_ids_and_offsets_match_reference(variant, text):
    codec, reference = codecs(variant)
    ids, offsets = codec.encode(text.encode())
    expected = reference.encode_as_offset_mapping(text.encode())
    assert ids.tolist() == expected["ids"]
    assert list(zip(offsets, offsets[1:], strict=False)) == expected["offsets"]


def test_edge_case_texts_round_trip(spark):
    path = tokenizer_file(MODEL)
    text = col("text")
    encoding = col("encoding")
    encoded_df = with_conflicting_columns(
        make_documents_df(spark, enumerate(EDGE_CASE_TEXTS * 2))
    ).withColumn("encoding", encode(text, path))
    reference = SentencePieceProcessor(model_file=path)
    results = encoded_df.select(
        text,
        "encoding.ids",
        decode(encoding["ids"], path),
        extract_source_texts(text, encoding),
    ).collect()
    assert len(results) == 2 * len(EDGE_CASE_TEXTS)
    for source, ids, decoded, source_spans in results:
        assert ids == reference.encode(source or "") and decoded == (
            reference.decode(ids) if ids else ""
        )
        assert "".join(source_spans) == (source or "") and len(source_spans) == len(ids)


def test_handles_invalid_utf8_and_null_ids(spark):
    path = tokenizer_file(MODEL)
    invalid_utf8 = lit(b"a\xffb").cast("string")
    decoded = decode(encode(invalid_utf8, path)["ids"], path), decode(
        lit(None).cast("array<int>"), path
    )
    assert spark.range(1).select(*decoded).first() == (
        "a\N{REPLACEMENT CHARACTER}b",
        "",
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        make_documents_df(spark, [])
        .select(encode(col("text"), tokenizer_file(MODEL)))
        .collect()
        == []
    )
