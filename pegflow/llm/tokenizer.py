"""Encode and decode text with a SentencePiece model.

Each task collects the uncached words in a batch, builds a suffix array over their concatenation, finds all vocabulary
pieces by binary search and relaxes the resulting lattice edges in position order. The SentencePiece package is only
used to read the model and apply its normalization. No shuffle is required.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from pegflow.llm.arrays import (
    to_list_array,
    slice_by_size,
    sizes_to_offsets,
    concat_ranges,
    slice_by_text_bytes,
)
from pegflow.llm.corpus import make_text_udf, with_derived_columns
from pegflow.llm.piece_lattice import (
    NO_PIECE,
    SEPARATOR,
    ViterbiSegmenter,
    Lattice,
    BpeSegmenter,
)

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# SentencePiece's space marker, and the penalty it subtracts from the lowest score for an unknown character.
_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0

_BATCH_BYTES = 4 << 20
_WORD_CACHE_SIZE = 500_000
_LATTICE_BATCH_BYTES = 1 << 18
_ID_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class Vocabulary:
    """A parsed SentencePiece model. ``pieces`` and ``surfaces`` are UTF-8 with space markers replaced by spaces."""

    serialized: bytes
    pieces: dict[bytes, int]
    surfaces: list[bytes]
    scores: list[float]
    byte_ids: list[int]
    unknown_id: int
    merges: bool
    dummy_prefix: bytes


def read_vocabulary(path: str | Path | None = None) -> Vocabulary:
    """Read a unigram or BPE model, by default from the TOKENIZER_DIR directory. Executors never open the file."""
    serialized = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    ).read_bytes()
    model = ModelProto.FromString(serialized)
    piece_types = ModelProto.SentencePiece
    spec = model.trainer_spec
    pieces_supported = all(
        entry.type not in (piece_types.USER_DEFINED, piece_types.UNUSED)
        for entry in model.pieces
    )
    if (
        not pieces_supported
        or spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or spec.treat_whitespace_as_suffix
    ):
        raise ValueError(
            "need a unigram or BPE model with leading space marks and no user-defined or unused pieces"
        )

    pieces = {}
    surfaces = []
    byte_ids = [spec.unk_id] * 256
    for piece_id, entry in enumerate(model.pieces):
        surface = (
            spec.unk_surface.encode() if entry.type == piece_types.UNKNOWN else b""
        )
        if entry.type == piece_types.NORMAL:
            surface = entry.piece.replace(_SPACE_MARK, " ").encode()
            pieces[surface] = piece_id
        elif entry.type == piece_types.BYTE:
            surface = bytes.fromhex(entry.piece[3:5])
            byte_ids[surface[0]] = piece_id
        surfaces.append(surface)
    scores = [entry.score for entry in model.pieces]
    prefix = b" " * model.normalizer_spec.add_dummy_prefix
    is_bpe = spec.model_type == TrainerSpec.BPE
    return Vocabulary(
        serialized, pieces, surfaces, scores, byte_ids, spec.unk_id, is_bpe, prefix
    )


class PieceCodec:
    """Encodes and decodes batches within one task, using a bounded cache of segmented words."""

    def __init__(self, vocabulary: Vocabulary):
        pieces = vocabulary.pieces
        scores = vocabulary.scores
        unknown_score = (
            min(scores[piece_id] for piece_id in pieces.values()) - _UNKNOWN_PENALTY
        )
        self._vocabulary = vocabulary
        self._lattice = Lattice(pieces)
        self._path = (
            BpeSegmenter(pieces, scores)
            if vocabulary.merges
            else ViterbiSegmenter(scores, unknown_score)
        )
        self._surfaces = pa.array(vocabulary.surfaces)
        self._lengths = np.append(pc.binary_length(self._surfaces), 1)
        self._splits_at_spaces = not any(b" " in piece.lstrip(b" ") for piece in pieces)
        self._normalizer: SentencePieceProcessor | None = None
        self._known_words = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def _words(self, texts: list[bytes]) -> pa.ListArray:
        """Normalize each text and split it before each run of spaces, unless a piece could span that boundary."""
        if self._normalizer is None:
            self._normalizer = SentencePieceProcessor(
                model_proto=self._vocabulary.serialized
            )
        replacement = SEPARATOR + b" " if self._splits_at_spaces else b" "
        normalized = (
            text
            and self._normalizer.normalize(text).replace(
                _SPACE_MARK.encode(), replacement
            )
            for text in texts
        )
        return pc.split_pattern(
            pa.array([text.replace(b" " + SEPARATOR, b" ") for text in normalized]),
            SEPARATOR,
        )

    def _segment(self, words: pa.Array) -> pa.ListArray:
        text = pc.binary_join(to_list_array(words, [len(words)]), SEPARATOR)[0].as_py()
        sizes = pc.binary_length(words).to_numpy()
        word_starts = sizes_to_offsets(sizes + 1)
        offsets_in_word = concat_ranges(0, sizes + 1)
        last_piece_ids = self._path.last_pieces(
            text, self._lattice.waves(text, offsets_in_word)
        )

        on_path = np.zeros(len(offsets_in_word), bool)
        positions = word_starts[1:] - 1
        while len(positions := positions[offsets_in_word[positions] > 0]):
            on_path[positions] = True
            positions -= self._lengths[last_piece_ids[positions]]
        piece_ends = on_path.nonzero()[0]
        fallback_ids = np.take(
            self._vocabulary.byte_ids, np.frombuffer(text, np.uint8)[piece_ends - 1]
        )
        ids = np.where(
            last_piece_ids[piece_ends] == NO_PIECE,
            fallback_ids,
            last_piece_ids[piece_ends],
        ).astype(np.int32)
        # Without byte fallback, consecutive unknown characters collapse into a single unknown piece.
        is_unknown = ids == self._vocabulary.unknown_id
        keep_mask = ~(
            is_unknown & np.roll(is_unknown, 1) & (offsets_in_word[piece_ends] > 1)
        )
        return to_list_array(
            ids[keep_mask], np.diff(np.searchsorted(piece_ends[keep_mask], word_starts))
        )

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        words_by_text = self._words(texts)
        # The earliest words seen tend to be the most frequent. Prepending them preserves their dictionary indices.
        cached_words = self._known_words[:_WORD_CACHE_SIZE]
        dict_encoded = pa.concat_arrays(
            [cached_words, words_by_text.flatten()]
        ).dictionary_encode()
        new_words = dict_encoded.dictionary[len(cached_words) :]
        segmented = [
            self._segment(new_words[chunk])
            for chunk in slice_by_text_bytes(new_words, _LATTICE_BATCH_BYTES)
        ]
        self._known_words = dict_encoded.dictionary
        self._known_ids = pa.concat_arrays(
            [self._known_ids[: len(cached_words)], *segmented]
        )
        ids_by_word = self._known_ids.take(dict_encoded.indices[len(cached_words) :])
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(words_by_text.offsets), ids_by_word.values
        )

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        unknown_id = self._vocabulary.unknown_id
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        surfaces = self._surfaces.take(
            np.where(
                (flat_ids >= 0) & (flat_ids < len(self._surfaces)), flat_ids, unknown_id
            )
        )
        joined = pc.binary_join(
            to_list_array(surfaces, ids.value_lengths().fill_null(0).to_numpy()), b""
        )
        return [
            text.removeprefix(self._vocabulary.dummy_prefix)
            for text in joined.to_pylist()
        ]


def encode_pieces(docs: DataFrame, model_path: str | Path | None = None) -> DataFrame:
    """Add ``piece_ids`` (without BOS or EOS tokens) and ``round_trip``, true if they decode to the original text.

    The round trip fails if the model's normalization changes the text, or if the text contains the space marker U+2581.
    Null or empty text produces no pieces. Each row is encoded independently.
    """
    codec = PieceCodec(read_vocabulary(model_path))

    def encode(texts: list[bytes]) -> pa.Array:
        ids = codec.encode(texts)
        round_trips = [
            decoded == text
            for decoded, text in zip(codec.decode(ids), texts, strict=True)
        ]
        return pa.StructArray.from_arrays(
            [ids, pa.array(round_trips)], ["piece_ids", "round_trip"]
        )

    encoded = make_text_udf(
        encode, "struct<piece_ids:array<int>,round_trip:boolean>", _BATCH_BYTES
    )("text")
    return with_derived_columns(
        docs,
        encoded,
        lambda result: {name: result[name] for name in ("piece_ids", "round_trip")},
    )


def decode_pieces(
    encoded: DataFrame, model_path: str | Path | None = None
) -> DataFrame:
    """Decode ``piece_ids`` into a ``decoded_text`` column.

    A null list decodes to an empty string, a null or out-of-range ID to the unknown piece, and invalid UTF-8 to U+FFFD.
    """
    codec = PieceCodec(read_vocabulary(model_path))

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for chunk in slice_by_size(
                ids.value_lengths().fill_null(0).to_numpy(), _ID_BATCH_SIZE
            ):
                yield pa.array(
                    [text.decode(errors="replace") for text in codec.decode(ids[chunk])]
                )

    return encoded.withColumn("decoded_text", decode("piece_ids"))
