"""Reading a SentencePiece model file, and rebuilding it from the parts of the `tokenizers` library."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum

from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class ModelType(IntEnum):
    UNIGRAM = 1
    BPE = 2


# Protobuf wire types, and the byte widths of the fixed-width types.
_VARINT, _DELIMITED = 0, 2
_FIXED_WIDTHS = {1: 8, 5: 4}
# Field numbers in sentencepiece_model.proto for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec, in that order.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << (7 * i)
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("not a SentencePiece model: a number is cut short")


def _parse_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of values by field number: integers for varints, otherwise bytes."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, offset = _read_varint(message, offset)
        else:
            width, offset = (
                _read_varint(message, offset)
                if wire_type == _DELIMITED
                else (_FIXED_WIDTHS.get(wire_type), offset)
            )
            if width is None or offset + width > len(message):
                raise ValueError(
                    f"not a SentencePiece model: field {field_number} cannot be read"
                )
            value = message[offset : offset + width]
            offset = offset + width
        fields[field_number].append(value)
    return fields


def _parse_settings(*parts: bytes) -> dict[int, int | bytes]:
    """Merge the parts of a protobuf message and return the last value of each field."""
    return {
        field_number: values[-1]
        for field_number, values in _parse_fields(b"".join(parts)).items()
    }


def disable_normaliser(content: bytes) -> bytes:
    """Return the serialised model with normalisation disabled. Appended protobuf fields override earlier values."""
    fields_to_clear = {
        _CHARACTER_MAP: _DELIMITED,
        _DUMMY_PREFIX: _VARINT,
        _SQUEEZE_SPACES: _VARINT,
    }
    overrides = b"".join(
        bytes([8 * field_number + wire_type, 0])
        for field_number, wire_type in fields_to_clear.items()
    )
    return content + bytes([8 * _NORMALISER + _DELIMITED, len(overrides)]) + overrides


@dataclass(frozen=True)
class Piece:
    text: str
    score: float
    type: PieceType

    @classmethod
    def parse(cls, message: bytes) -> "Piece":
        fields = _parse_settings(message)
        [score] = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
        return cls(
            fields.get(_TEXT, b"").decode(),
            score,
            PieceType(fields.get(_TYPE, PieceType.NORMAL)),
        )


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and encoding settings of a SentencePiece model. A piece's id is its index in `pieces`."""

    pieces: tuple[Piece, ...]
    type: ModelType
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a model, raising ValueError if it is corrupt or is not unigram or BPE with a leading space marker."""
        fields = _parse_fields(content)
        trainer = _parse_settings(*fields[_TRAINER])
        normaliser = _parse_settings(*fields[_NORMALISER])
        pieces = tuple(map(Piece.parse, fields[_PIECES]))
        if sum(piece.type == PieceType.UNKNOWN for piece in pieces) != 1:
            raise ValueError(
                "not a SentencePiece model: it needs exactly one piece for unknown text"
            )
        if trainer.get(_MARKER_AS_SUFFIX) or not normaliser.get(_ESCAPE_SPACES, True):
            raise ValueError(
                "only models that mark a space at the start of the next word are supported"
            )
        return cls(
            pieces,
            ModelType(trainer.get(_MODEL_TYPE, ModelType.UNIGRAM)),
            bool(trainer.get(_BYTE_FALLBACK)),
            trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
            normaliser.get(_CHARACTER_MAP, b""),
            bool(normaliser.get(_DUMMY_PREFIX, True)),
            bool(normaliser.get(_SQUEEZE_SPACES, True)),
        )

    @property
    def has_independent_words(self) -> bool:
        """Whether words can be encoded independently, meaning no piece spans a word and the following space."""
        return not any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes (surface form) of each token id."""
        special_surfaces = {
            PieceType.CONTROL: b"",
            PieceType.UNKNOWN: self.unknown_surface,
        }

        def decode_piece(piece: Piece) -> bytes:
            if piece.type == PieceType.BYTE:
                return bytes.fromhex(piece.text.removeprefix("<0x").removesuffix(">"))
            return special_surfaces.get(
                piece.type, piece.text.replace(SPACE_MARKER, " ").encode()
            )

        return [decode_piece(piece) for piece in self.pieces]

    def normaliser(self) -> normalizers.Normalizer | None:
        """Build a normaliser from the model's character map and whitespace rules, or return None if it has neither."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeeze_spaces:
            steps += [
                normalizers.Replace(Regex(" {2,}"), " "),
                normalizers.Replace(Regex(rf"\A |[ {SPACE_MARKER}]+\z"), ""),
            ]
        return normalizers.Sequence(steps) if steps else None

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that replaces spaces with the marker and splits the text into pieces.

        Its input must already be normalised and include any dummy prefix.
        """
        # Prefix reserved pieces with a space so they never match the input, whose spaces have been replaced by markers.
        matchable_types = (PieceType.NORMAL, PieceType.USER_DEFINED, PieceType.BYTE)
        tokens = [
            piece.text if piece.type in matchable_types else f" {piece.text}"
            for piece in self.pieces
        ]
        unk_id = [piece.type for piece in self.pieces].index(PieceType.UNKNOWN)
        build_model = self._bpe if self.type == ModelType.BPE else self._unigram
        tokenizer = Tokenizer(build_model(tokens, unk_id))
        tokenizer.normalizer = normalizers.Replace(" ", SPACE_MARKER)
        if self.type == ModelType.UNIGRAM and self.byte_fallback:
            # Split literal text such as "<0x41>" so it is not mistaken for a byte-fallback piece.
            tokenizer.pre_tokenizer = pre_tokenizers.Split(
                Regex("(?<=<0)x(?=[0-9A-F]{2}>)"), "merged_with_next"
            )
        tokenizer.add_tokens(
            [
                piece.text
                for piece in self.pieces
                if piece.type == PieceType.USER_DEFINED
            ]
        )
        return tokenizer

    def _unigram(self, tokens: list[str], unk_id: int) -> models.Unigram:
        vocab = [(token, piece.score) for token, piece in zip(tokens, self.pieces)]
        return models.Unigram(vocab, unk_id, self.byte_fallback)

    def _bpe(self, tokens: list[str], unk_id: int) -> models.BPE:
        """Build a BPE model with one merge for each split of a piece into two others, ranked by the piece's score.

        SentencePiece breaks ties by merging leftmost first. Ranking the longer left part higher reproduces this.
        """
        vocab = {token: token_id for token_id, token in enumerate(tokens)}
        ranked_merges = sorted(
            (-piece.score, -split, piece.text[:split], piece.text[split:])
            for piece in self.pieces
            if piece.type == PieceType.NORMAL
            for split in range(1, len(piece.text))
            if piece.text[:split] in vocab and piece.text[split:] in vocab
        )
        merges = [(left, right) for _, _, left, right in ranked_merges]
        return models.BPE(
            vocab,
            merges,
            unk_token=tokens[unk_id],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )
