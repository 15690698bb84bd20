"""Tests for tokenisation with offsets, compared with the SentencePiece library."""

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec

from shelfwise.llm.pieces import decode_pieces, encode_pieces, load_model
from shelfwise.llm.queries import load_piece_model
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, table

# Synthetic inputs: compatibility characters, combining marks, unusual whitespace, control characters and piece names.
EDGE_CASE_STRINGS = [
    *"aZ é\t\n\0\x7f▁ﬁ①½㍿Ａｶﾞ가😀́ 　​¨가",
    "  ",
    "<s>",
    "<0x41>",
    "ＫＥＥＰ",
]
TEXT_STRATEGY = st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=12).map(
    "".join
) | st.text(max_size=20)


def variant(model_dir, rule_name, squeeze, byte_fallback=True):
    """Build a model from the production vocabulary and a built-in SentencePiece normalisation rule."""
    model = ModelProto.FromString(load_piece_model().whole)
    serialised_spec = sentencepiece.SentencePieceNormalizer(
        rule_name=rule_name
    ).serialized_normalizer_spec()
    model.normalizer_spec.precompiled_charsmap = NormalizerSpec.FromString(
        serialised_spec
    ).precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = squeeze
    model.pieces.add(piece="ＫＥＥＰ", type="USER_DEFINED")
    if not byte_fallback:
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    path = model_dir / f"{rule_name}-{squeeze}-{byte_fallback}.model"
    path.write_bytes(model.SerializeToString())
    return load_model(path)


@pytest.fixture(
    scope="module",
    params=[None, ("nmt_nfkc", True), ("nfkc_cf", False, False)],
    ids=str,
)
def model(request, tmp_path_factory):
    return (
        variant(tmp_path_factory.mktemp("models"), *request.param)
        if request.param
        else load_piece_model()
    )


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model.whole)


@pytest.fixture(scope="module")
def segmenter(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model.segmenter)


@given(source=TEXT_STRATEGY.map(str.encode) | st.binary(max_size=12))
@settings(deadline=None, max_examples=400, database=None)
def test_ids_match_sentencepiece_even_for_malformed_bytes(
    model, library, segmenter, source
):
    assert model.pieces(source, segmenter)[0].tolist() == library.encode(source)


@given(text=TEXT_STRATEGY)
@settings(deadline=None, max_examples=400, database=None)
def test_spans_match_sentencepiece(model, library, segmenter, text):
    offsets = model.pieces(text.encode(), segmenter)[1].tolist()
    expected = [
        (piece.begin, piece.end)
        for piece in library.encode_as_proto(text.encode()).pieces
    ]
    assert list(zip(offsets, offsets[1:])) == expected


def test_offsets_refer_to_source_text_before_normalisation(tmp_path):
    model = variant(tmp_path, "nmt_nfkc", squeeze=True)
    source = "  ﬁne   ｄａｙ ".encode()
    _, offsets = model.pieces(
        source, sentencepiece.SentencePieceProcessor(model_proto=model.segmenter)
    )
    assert [
        source[start:stop].decode() for start, stop in zip(offsets, offsets[1:])
    ] == ["ﬁne", "   ｄａｙ"]


def test_full_text_round_trip_matches_sentencepiece(spark, model, library):
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "".join(EDGE_CASE_STRINGS)),
        *[(None, "twice")] * 2,
        (5, "lång " * 60_000),
    ]
    encoded = encode_pieces(table(spark, rows), model, round_trip=True)
    results = encoded.withColumn("again", decode_pieces("ids", model)).collect()
    assert len(results) == len(rows) and "text" not in encoded.columns
    for row in results:
        assert row.ids == library.encode(dict(rows)[row.doc_id] or "")
        assert row.decoded == row.again == (library.decode(row.ids) if row.ids else "")
        assert len(row.offsets) == len(row.ids) + 1
        assert {row[name] for name in CONFLICTING_COLUMN_NAMES} == {"extra"}


def test_null_ids_decode_to_empty_string(spark):
    ids = spark.createDataFrame([(None,), ([None],)], "ids array<int>")
    assert ids.select(decode_pieces("ids", load_piece_model())).collect() == [
        ("",),
        ("",),
    ]


def test_empty_input_returns_no_rows(spark):
    assert encode_pieces(table(spark, []), load_piece_model()).collect() == []
