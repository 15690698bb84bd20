"""SentencePiece encoding that knows which source bytes each piece stands for, and decoding.

Texts are normalised here, so that the alignment can be recorded. The library then only segments the
normalised text, and the pieces' borders are projected back through the alignment.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    lit,
    struct,
)
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from shelfwise.llm.arrays import split_batches, to_list_array, lengths_to_offsets
from shelfwise.llm.corpus import spread, text_bytes, unpack_documents
from shelfwise.llm.normaliser import CharacterMap, Normaliser

BATCH_BYTES = 2**20
Piece = ModelProto.SentencePiece


@dataclass(frozen=True, repr=False)
class PieceModel:
    """A SentencePiece model, in the parts that tasks need. `widths` holds each piece's normalised bytes."""

    whole: bytes
    segmenter: bytes
    normaliser: Normaliser
    widths: np.ndarray

    def pieces(
        self, source: bytes, segmenter: SentencePieceProcessor
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids of one text and their offsets in it, given the loaded `segmenter`."""
        text, origins = self.normaliser(source)
        ids = segmenter.encode_as_numpy(text)
        widths = self.widths[ids]
        if segmenter.unk_id() in ids:
            # The unknown piece stands for any run of characters, which the library gives as its surface.
            widths = [
                len(surface.encode())
                for surface in segmenter.encode_as_pieces(text.decode())
            ]
        return ids, origins[lengths_to_offsets(widths)]


def load_model(path: str | Path) -> PieceModel:
    """Read a `.model` file. Only the machine that submits the job needs to have it."""
    whole = Path(path).read_bytes()
    model = ModelProto.FromString(whole)
    rules = model.normalizer_spec
    space_is_suffix = model.trainer_spec.treat_whitespace_as_suffix
    normaliser = Normaliser(
        character_map=(
            CharacterMap(rules.precompiled_charsmap)
            if rules.precompiled_charsmap
            else None
        ),
        protected=[
            piece.piece.encode()
            for piece in model.pieces
            if piece.type == Piece.USER_DEFINED
        ],
        squeeze_spaces=rules.remove_extra_whitespaces,
        escape_spaces=rules.escape_whitespaces,
        space_before=rules.add_dummy_prefix and not space_is_suffix,
        space_after=rules.add_dummy_prefix and space_is_suffix,
    )
    widths = np.array(
        [
            1 if piece.type == Piece.BYTE else len(piece.piece.encode())
            for piece in model.pieces
        ]
    )
    rules.precompiled_charsmap = b""
    rules.remove_extra_whitespaces = rules.escape_whitespaces = (
        rules.add_dummy_prefix
    ) = False
    return PieceModel(whole, model.SerializeToString(), normaliser, widths)


def encode_pieces(
    docs: DataFrame, model: PieceModel, round_trip: bool = False
) -> DataFrame:
    """Replace `text` by its piece `ids` and their `offsets`; `round_trip` adds the `decoded` text.

    The ids are the library's, without begin or end ids. Piece i stands for the UTF-8 bytes of the
    source from `offsets[i]` up to `offsets[i + 1]`. Where several pieces come from one character or
    rule, the last has its bytes and the others are empty.

    Texts are encoded whole, row by row, so repeated rows stay. Null and empty texts have no ids and
    decode to the empty text. Other columns pass through, unless a result takes their name.
    """
    others = (
        col("doc")[name].alias(name) for name in docs.columns if name.lower() != "text"
    )
    rows = spread(docs).select(struct("*").alias("doc"), text_bytes().alias("utf8"))
    rows = rows.withColumn("doc", struct(*others, lit("").alias("text")))
    results = StructType.fromDDL(
        "ids array<int>, offsets array<int>" + ", decoded string" * round_trip
    )
    encoded = rows.mapInArrow(
        partial(_encode_batches, model, round_trip),
        StructType([rows.schema["doc"], *results]),
    )
    return unpack_documents(
        encoded, **{name: col(name) for name in results.names}
    ).drop("text")


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """The text that the library makes of an array of ids. A null array is empty, and null ids are skipped."""

    @arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = SentencePieceProcessor(model_proto=model.whole)
        for rows in batches:
            yield _decode_rows(decoder, (row.values.to_numpy() for row in rows))

    return decoded(coalesce(array_compact(ids), array()).cast("array<int>"))


def _encode_batches(
    model: PieceModel, round_trip: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    segmenter = SentencePieceProcessor(model_proto=model.segmenter)
    decoder = SentencePieceProcessor(model_proto=model.whole) if round_trip else None
    for batch in split_batches(batches, "utf8", BATCH_BYTES):
        ids, offsets = zip(
            *(model.pieces(source, segmenter) for source in batch["utf8"].to_pylist())
        )
        columns = {
            "doc": batch["doc"],
            "ids": to_list_array(ids, np.int32),
            "offsets": to_list_array(offsets, np.int32),
        }
        yield pa.record_batch(
            columns | ({"decoded": _decode_rows(decoder, ids)} if round_trip else {})
        )


def _decode_rows(decoder: SentencePieceProcessor, rows) -> pa.Array:
    return pa.array(
        [decoder.decode(ids) if len(ids) else "" for ids in rows], pa.string()
    )
