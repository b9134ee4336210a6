"""SentencePiece encoding and decoding with the `tokenizers` library, verified against the reference implementation."""

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from starloom.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    list_array,
    concat_ranges,
    utf8_bytes,
)
from starloom.llm.documents import select_texts
from starloom.llm.piece_model import (
    SPACE_MARKER,
    PieceModel,
    PieceType,
    disable_normaliser,
)
from starloom.llm.segments import EncodedBatch, SegmentEncoder
from starloom.llm.tasks import map_texts, ship_library


class PieceCodec:
    """A batch encoder and decoder for the serialised SentencePiece model in `content`."""

    def __init__(self, content: bytes, verify: bool):
        self._model = PieceModel.parse(content)
        self._normaliser = self._model.normaliser()
        self._original = reference_encode = None
        if verify:
            self._original = SentencePieceProcessor(model_proto=content)
            reference_encode = SentencePieceProcessor(
                model_proto=disable_normaliser(content), num_threads=1
            ).encode
        separators = b" " if self._model.has_independent_words else b""
        self._encoder = SegmentEncoder(
            self._model.tokenizer(), separators, reference_encode
        )

        surfaces = self._model.surfaces()
        # The second half of the lookup table is for pieces at the start of a text, where the marker is the dummy prefix.
        drops_marker = self._model.dummy_prefix or self._model.squeeze_spaces
        strip_flags = (
            drops_marker and piece.text.startswith(SPACE_MARKER)
            for piece in self._model.pieces
        )
        self._surfaces = pa.array(
            surfaces + [surface[skip:] for surface, skip in zip(surfaces, strip_flags)],
            pa.large_binary(),
        )
        self._types = np.array([piece.type for piece in self._model.pieces])
        is_bare_marker = np.array(
            [piece.text == SPACE_MARKER for piece in self._model.pieces]
        )
        self._ends_start = (self._types != PieceType.CONTROL) & ~(
            is_bare_marker & self._model.squeeze_spaces
        )

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode texts to token ids. `agrees` flags texts whose normalisation and per-segment ids match SentencePiece."""
        normalised = texts
        if self._normaliser:
            normalised = pa.array(
                map(self._normaliser.normalize_str, texts.to_pylist()), pa.string()
            )
        if self._model.dummy_prefix:
            normalised = pc.if_else(
                pc.equal(normalised, ""),
                "",
                pc.binary_replace_slice(normalised, 0, 0, " "),
            )
        encoded = self._encoder.encode(normalised)
        if self._original and self._normaliser:
            expected = pa.array(
                self._original.normalize(texts.to_pylist()), pa.string()
            )
            encoded.agrees[:] &= pc.equal(
                pc.replace_substring(normalised, " ", SPACE_MARKER), expected
            ).to_numpy(False)
        return encoded

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode token ids to texts. Out-of-vocabulary ids become the unknown piece, and invalid UTF-8 becomes U+FFFD."""
        ids = np.where(
            (ids >= 0) & (ids < len(self._types)),
            ids,
            np.argmax(self._types == PieceType.UNKNOWN),
        )
        visible_indices = np.append(np.flatnonzero(self._ends_start[ids]), len(ids))
        prefix_ends = np.minimum(
            visible_indices[np.searchsorted(visible_indices, offsets[:-1])] + 1,
            offsets[1:],
        )
        ids[concat_ranges(offsets[:-1], prefix_ends - offsets[:-1])] += len(self._types)
        data, byte_offsets = utf8_bytes(self._surfaces.take(ids))
        raw_texts = binary_array(data, byte_offsets[offsets]).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.string()
        )


@lru_cache(maxsize=1)
def _get_codec(content: bytes, verify: bool) -> PieceCodec:
    """Return a cached codec, so each Python worker builds the tokenizer once and reuses it across tasks."""
    return PieceCodec(content, verify)


def encode_pieces(docs: DataFrame, model_path: str, verify: bool = True) -> DataFrame:
    """Encode each full text without a shuffle, returning `doc_id` and `ids`. An empty text yields an empty list.

    `verify` adds `parity` (the ids match SentencePiece's) and `round_trip` (they decode to exactly the input text). A
    text does not round-trip if normalisation changes it or it contains the space marker. Repeated rows and null ids
    each get a result. The model file is read on the driver and broadcast.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(_read_model(model_path))

    def encode(batch: pa.RecordBatch) -> list:
        codec = _get_codec(broadcast_model.value, verify)
        encoded = codec.encode(batch["text"])
        columns = [batch["doc_id"], list_array(encoded.ids, encoded.bounds)]
        if verify:
            columns += [
                encoded.agrees,
                pc.equal(codec.decode(encoded.ids, encoded.bounds), batch["text"]),
            ]
        return columns

    verify_fields = ", parity boolean, round_trip boolean" if verify else ""
    return map_texts(
        select_texts(docs), encode, f"doc_id long, ids array<int>{verify_fields}"
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode `ids`, returning `doc_id` and `text`. A null list is treated as empty, and a null element as unknown."""
    ship_library(encoded.sparkSession)
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(
        _read_model(model_path)
    )

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return _get_codec(broadcast_model.value, False).decode(
            id_lists.flatten().fill_null(-1).to_numpy(), offsets
        )

    return encoded.select("doc_id", decode("ids").alias("text"))


def _read_model(path: str) -> bytes:
    """Read and validate the model file, so an invalid file fails before any task starts."""
    content = Path(path).read_bytes()
    PieceModel.parse(content)
    return content
