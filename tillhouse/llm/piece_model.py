"""Parse a SentencePiece model file and convert it to a `tokenizers.Tokenizer`."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"

# Enum values and field numbers from sentencepiece_model.proto.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_UNIGRAM, _BPE = 1, 2
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _WHITESPACE_AS_SUFFIX, _BYTE_FALLBACK, _UNKNOWN_SURFACE = 3, 24, 35, 44
_CHARSMAP, _ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES, _ESCAPE_WHITESPACES = (
    2,
    3,
    4,
    5,
)


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model: pieces, scores and kinds indexed by id, settings, and the raw bytes in `proto`."""

    proto: bytes
    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    is_unigram: bool
    byte_fallback: bool
    unknown_surface: str
    charsmap: bytes
    add_dummy_prefix: bool
    remove_extra_whitespaces: bool

    @classmethod
    def read(cls, model_file: str) -> "PieceModel":
        """Load a model file. Raises ValueError unless it is a unigram or BPE model that marks word starts."""
        proto = Path(model_file).read_bytes()
        fields = list(_fields(proto))
        entries = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer, normalizer = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER_SPEC, _NORMALIZER_SPEC)
        )
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        marks_word_starts = normalizer.get(_ESCAPE_WHITESPACES, 1) and not trainer.get(
            _WHITESPACE_AS_SUFFIX
        )
        if model_type not in (_UNIGRAM, _BPE) or not marks_word_starts:
            raise ValueError(
                f"{model_file} is not a unigram or BPE model that marks the starts of words"
            )
        return cls(
            proto,
            pieces=[entry[_TEXT].decode() for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ],
            kinds=[entry.get(_KIND, NORMAL) for entry in entries],
            is_unigram=model_type == _UNIGRAM,
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            charsmap=normalizer.get(_CHARSMAP, b""),
            add_dummy_prefix=bool(normalizer.get(_ADD_DUMMY_PREFIX, 1)),
            remove_extra_whitespaces=bool(normalizer.get(_REMOVE_EXTRA_WHITESPACES, 1)),
        )

    @property
    def encodes_word_by_word(self) -> bool:
        """Whether encoding words separately gives the same ids, with the text split before each run of spaces.

        This requires a dummy prefix to replace the space, no normalisation, and no piece that spans a word boundary.
        """
        only_adds_prefix = (
            self.add_dummy_prefix
            and not self.charsmap
            and not self.remove_extra_whitespaces
        )
        return only_adds_prefix and not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self.pieces
        )

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that produces the same ids. Control pieces such as `<s>` never match input text."""
        tokenizer = Tokenizer(self._unigram() if self.is_unigram else self._bpe())
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.remove_extra_whitespaces:
            steps.append(
                normalizers.Replace(Regex(rf"\A +|(?<= ) +|[ {SPACE_MARKER}]+\z"), "")
            )
        if self.add_dummy_prefix:
            steps.append(normalizers.Prepend(SPACE_MARKER))
        tokenizer.normalizer = normalizers.Sequence(steps)
        splitters = [
            pre_tokenizers.Metaspace(SPACE_MARKER, prepend_scheme="never", split=False)
        ]
        if not self.is_unigram and (
            symbols := sorted(self._of_kind(USER_DEFINED), key=len, reverse=True)
        ):
            pattern = "|".join(
                "".join(rf"\x{{{ord(character):x}}}" for character in symbol)
                for symbol in symbols
            )
            splitters.append(pre_tokenizers.Split(Regex(pattern), "isolated"))
        if self.byte_fallback and (self.is_unigram or USER_DEFINED in self.kinds):
            # These models look up whole strings, so literal text such as `<0x41>` would otherwise match a byte piece.
            splitters.append(
                pre_tokenizers.Split(
                    Regex("<(?=0x[0-9A-F]{2}>)"), "merged_with_previous"
                )
            )
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(splitters)
        return tokenizer

    def _of_kind(self, target_kind: int) -> dict[str, float]:
        return {
            piece: score
            for piece, score, kind in zip(self.pieces, self.scores, self.kinds)
            if kind == target_kind
        }

    def _spellings(self) -> list[str]:
        """Return the pieces by id. Those that must not match get a leading space, which normalised text never has."""
        reserved_kinds = (UNKNOWN, CONTROL, UNUSED)
        return [
            f" {piece}" if kind in reserved_kinds else piece
            for piece, kind in zip(self.pieces, self.kinds)
        ]

    def _unigram(self) -> models.Unigram:
        """Build the unigram model.

        `tokenizers` derives its unknown-character penalty from the minimum score, so no other kind of piece may
        score below the lowest normal piece.
        """
        min_score = min(self._of_kind(NORMAL).values())
        scores = [
            {NORMAL: score, USER_DEFINED: 0.1 * (len(piece.encode()) - 1)}.get(
                kind, min_score
            )
            for piece, score, kind in zip(self.pieces, self.scores, self.kinds)
        ]
        return models.Unigram(
            list(zip(self._spellings(), scores)),
            self.kinds.index(UNKNOWN),
            self.byte_fallback,
        )

    def _bpe(self) -> models.BPE:
        """Build the BPE model, ranking merges by the score of the merged piece as SentencePiece does.

        SentencePiece breaks ties by merging leftmost first, which is equivalent to preferring the longest left part.
        """
        scores = self._of_kind(NORMAL)
        splits = (
            (piece[:i], piece[i:]) for piece in scores for i in range(1, len(piece))
        )
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        merges.sort(key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0])))
        vocab = self._spellings()
        return models.BPE(
            {piece: piece_id for piece_id, piece in enumerate(vocab)},
            merges,
            cache_capacity=0,
            unk_token=vocab[self.kinds.index(UNKNOWN)],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
            ignore_merges=USER_DEFINED in self.kinds,
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a protobuf message. Non-varint values are left as raw bytes."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            value, shift, offset = (
                value | (message[offset] & 0x7F) << shift,
                shift + 7,
                offset + 1,
            )
            if message[offset - 1] < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        elif wire_type in (1, 2, 5):
            length = read_varint() if wire_type == 2 else 8 if wire_type == 1 else 4
            offset += length
            yield field_number, message[offset - length : offset]
        else:
            raise ValueError("the file is not a SentencePiece model")
