from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from pegflow.llm.piece_lattice import NO_PIECE, SEPARATOR, Lattice
from pegflow.llm.queries import document_pieces
from pegflow.llm.tokenizer import (
    PieceCodec,
    decode_pieces,
    encode_pieces,
    read_vocabulary,
)
from tests.llm.corpora import make_docs_df, edge_case_rows, read_stored_rows

FRAGMENTS = [
    " ",
    "   ",
    "\n",
    "a",
    "aa",
    "the",
    "ing",
    "=",
    "--",
    "é",
    "▁",
    "<s>",
    "<0x41>",
    "𓂀",
    "\x00",
    "при",
    "12",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=30).map(
    "".join
)


@pytest.fixture(scope="module")
def codec() -> PieceCodec:
    return PieceCodec(read_vocabulary())


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=read_vocabulary().serialized)


def test_lattice_has_edges_for_all_matches_and_unknown_characters():
    lattice = Lattice({b"a": 0, b"b": 1, b"ab": 2, b"aba": 3, b"bb": 4})
    waves = lattice.waves(
        b"abab" + SEPARATOR + "bé".encode(), np.array([0, 1, 2, 3, 4, 0, 1, 2, 3])
    )
    assert [list(zip(*wave, strict=True)) for wave in waves] == [
        [(0, 1, 0), (5, 6, 1)],
        [(0, 2, 2), (1, 2, 1), (6, 7, NO_PIECE)],
        [(0, 3, 3), (2, 3, 0), (7, 8, NO_PIECE)],
        [(2, 4, 2), (3, 4, 1)],
    ]


@settings(deadline=None, max_examples=60)
@given(st.lists(TEXTS, min_size=1, max_size=10))
def test_bpe_encoding_and_decoding_match_sentencepiece(codec, library, texts):
    ids = codec.encode([text.encode() for text in texts])
    assert ids.to_pylist() == library.encode(texts)
    assert [text.decode() for text in codec.decode(ids)] == [
        library.decode(piece_ids) or "" for piece_ids in ids.to_pylist()
    ]


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_ids_match_sentencepiece(tmp_path, small_source, byte_fallback):
    # Convert the default vocabulary to a unigram model with random scores.
    model = ModelProto.FromString(read_vocabulary().serialized)
    rng = random.Random(1)
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
        TrainerSpec.UNIGRAM,
        byte_fallback,
    )
    model.normalizer_spec.remove_extra_whitespaces = True
    if not byte_fallback:
        del model.pieces[3:259]
    for piece in model.pieces:
        piece.score = -rng.randint(128, 1024) / 64
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    texts = [text for _, text in read_stored_rows(small_source)[:40]] + ["a𓂀𓂀b  𓂀", ""]
    ids = PieceCodec(read_vocabulary(tmp_path / "unigram.model")).encode(
        [text.encode() for text in texts]
    )
    assert ids.to_pylist() == SentencePieceProcessor(
        model_proto=model.SerializeToString()
    ).encode(texts)


def test_edge_case_rows_round_trip(spark, library):
    rows = [*edge_case_rows(), (1, "a▁b")]
    result = decode_pieces(encode_pieces(make_docs_df(spark, rows))).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    for row in result:
        assert row.piece_ids == library.encode(row.text or "")
        assert row.decoded_text == (row.text or "").replace("▁", " ")
        assert row.round_trip == (row.doc_id != 1)


def test_invalid_ids_decode_to_placeholders(spark):
    invalid_df = spark.createDataFrame(
        [(None,), ([1, None, 10**6, 2],), ([3 + 0xC3],)], "piece_ids array<int>"
    )
    assert [
        row.decoded_text.split() for row in decode_pieces(invalid_df).collect()
    ] == [[], ["⁇", "⁇"], ["�"]]


def test_document_pieces_query_matches_sentencepiece(spark, source, library):
    expected = {
        doc_id: (library.encode(text), True)
        for doc_id, text in read_stored_rows(source)
    }
    result = document_pieces(spark, source).toArrow().to_pylist()
    assert {
        row["doc_id"]: (row["piece_ids"], row["round_trip"]) for row in result
    } == expected
