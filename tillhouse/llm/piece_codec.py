"""Encode text to SentencePiece ids using the `tokenizers` library as the backend, and decode ids back to text.

Both directions run in a single pass without a shuffle. All backend output is validated against the reference
`sentencepiece` library, and the result of that parity check is included in the output.
"""

import codecs
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    from_byte_buffer,
    iter_chunks,
    list_array,
    offsets_to_segment_ids,
    run_offsets,
    struct_array,
    segment_sums,
)
from tillhouse.llm.corpus import with_small_arrow_batches, to_valid_utf8, with_fields
from tillhouse.llm.piece_model import BYTE, CONTROL, SPACE_MARKER, UNKNOWN, PieceModel
from tillhouse.llm.words import WordMemo

_IDS_TYPE = pa.list_(pa.int32())
_CHUNK_BYTES = 4 << 20
_CHUNK_IDS = 1 << 20


def encode_pieces(
    docs: DataFrame, model_file: str, num_threads: int = 2, text_col: str = "text"
) -> DataFrame:
    """Encode each full text to `ids`, without BOS or EOS ids, and add two validation columns.

    `parity` is true if the `sentencepiece` library produces the same ids; on a mismatch, that library's ids are
    returned. `round_trip` is true if the ids decode back to the text. It is false if the model normalises the text
    or has no piece for part of it, or if the text contains the space marker `▁` itself. All three columns
    replace any existing columns with those names.

    Each task encodes its batches on `num_threads` threads. A null text is treated as empty and has no ids, invalid
    UTF-8 is read as U+FFFD, and no other column affects the result. `model_file` is read on the driver.
    """
    model = PieceModel.read(model_file)
    tokenizer_json = model.tokenizer().to_str()
    decoder = _Decoder(model)
    proto = model.proto
    by_word = model.encodes_word_by_word

    @arrow_udf("ids array<int>, parity boolean, round_trip boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_batch = _make_validating_encoder(tokenizer_json, proto, num_threads)
        cache = WordMemo(
            lambda words: encode_batch([word[1:] for word in words]), capacity=8 << 20
        )
        for texts in iter_chunks(batches, _CHUNK_BYTES):
            ids, parity = (
                _encode_by_word(texts, cache)
                if by_word
                else encode_batch(texts.to_pylist()).flatten()
            )
            yield struct_array(
                ids=ids, parity=parity, round_trip=pc.equal(decoder.decode(ids), texts)
            )

    return with_fields(with_small_arrow_batches(docs), encode(to_valid_utf8(text_col)))


def decode_pieces(
    df: DataFrame, model_file: str, ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """Decode each row's ids into `text_col`, replacing any existing column with that name.

    A null array decodes to null and an empty array to an empty string. Control ids are skipped, null or
    out-of-vocabulary ids decode as the unknown piece, and each fallback byte that is not part of a valid UTF-8
    sequence becomes U+FFFD.
    """
    decoder = _Decoder(PieceModel.read(model_file))

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            offsets = run_offsets(
                np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())
                // _CHUNK_IDS
            )
            for chunk in (ids[start:end] for start, end in zip(offsets, offsets[1:])):
                yield pc.if_else(chunk.is_valid(), decoder.decode(chunk), None)

    return with_small_arrow_batches(df).withColumn(
        text_col, decode(col(ids_col).cast("array<long>"))
    )


def _make_validating_encoder(
    tokenizer_json: str, proto: bytes, num_threads: int
) -> Callable[[list[str]], pa.StructArray]:
    os.environ.update(RAYON_NUM_THREADS=str(num_threads), TOKENIZERS_PARALLELISM="true")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    reference = sentencepiece.SentencePieceProcessor(model_proto=proto)

    def encode_batch(texts: list[str]) -> pa.StructArray:
        actual = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
        expected = reference.encode(texts, num_threads=num_threads) if texts else []
        parity = np.array(
            [
                actual_ids == expected_ids
                for actual_ids, expected_ids in zip(actual, expected)
            ],
            bool,
        )
        for index in np.flatnonzero(~parity):
            actual[index] = expected[index]
        return struct_array(ids=pa.array(actual, _IDS_TYPE), parity=parity)

    return encode_batch


def _encode_by_word(
    texts: pa.Array, cache: WordMemo
) -> tuple[pa.ListArray, np.ndarray]:
    """Encode texts by concatenating cached per-word ids. Each word is a leading space plus at least one character."""
    data, offsets = to_byte_buffer(
        pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
    )
    is_space = data == 0x20
    # Treat the marker's last byte as a space too. Other characters ending in that byte only cause a few skipped splits.
    split_mask = is_space & ~np.roll(is_space | (data == SPACE_MARKER.encode()[-1]), 1)
    split_mask[offsets[offsets > 0] - 1] = False
    encoded_words, text_offsets = cache.look_up(data, offsets, split_mask)
    ids, parity = encoded_words.flatten()
    mismatch_counts = segment_sums(~parity.to_numpy(zero_copy_only=False), text_offsets)
    return (
        list_array(ids.values, ids.offsets.to_numpy()[text_offsets]),
        mismatch_counts == 0,
    )


class _Decoder:
    """Decodes ids with a lookup table of piece bytes. The second half of the table omits the leading space marker."""

    def __init__(self, model: PieceModel):
        def piece_to_bytes(piece: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes.fromhex(piece[3:5])
            return (
                {CONTROL: "", UNKNOWN: model.unknown_surface}
                .get(kind, piece.replace(SPACE_MARKER, " "))
                .encode()
            )

        strip_prefix = model.add_dummy_prefix or model.remove_extra_whitespaces
        stripped_pieces = [
            piece.removeprefix(SPACE_MARKER) if strip_prefix else piece
            for piece in model.pieces
        ]
        self._surfaces = pa.array(
            list(map(piece_to_bytes, model.pieces + stripped_pieces, model.kinds * 2)),
            pa.binary(),
        )
        self._size = len(model.pieces)
        self._unknown = model.kinds.index(UNKNOWN)
        is_extra_space = np.array(
            [
                model.remove_extra_whitespaces and piece == SPACE_MARKER
                for piece in model.pieces
            ]
        )
        self._opens_text = (np.array(model.kinds) != CONTROL) & ~is_extra_space
        self._is_control = np.array(model.kinds * 2) == CONTROL

    def decode(self, id_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown).astype(
            np.intp
        )
        content_offsets = lengths_to_offsets(self._opens_text[ids])
        ids[
            content_offsets[:-1]
            == content_offsets[offsets][offsets_to_segment_ids(offsets)]
        ] += self._size
        surfaces = self._surfaces.take(ids)
        data, piece_offsets = to_byte_buffer(surfaces)
        if not self._is_control[ids].any():
            try:
                return from_byte_buffer(data, piece_offsets[offsets], pa.binary()).cast(
                    pa.string()
                )
            except pa.ArrowInvalid:
                pass
        return pa.array(
            [
                self._mend(data, piece_offsets[a : b + 1], ids[a:b])
                for a, b in zip(offsets, offsets[1:])
            ]
        )

    def _mend(
        self, data: np.ndarray, piece_offsets: np.ndarray, ids: np.ndarray
    ) -> str:
        """Decode one text, replacing invalid fallback bytes with U+FFFD. A control piece ends a UTF-8 sequence."""
        codecs.register_error("each_byte", lambda error: ("�", error.start + 1))
        splits = piece_offsets[run_offsets(self._is_control[ids])]
        return "".join(
            data[start:end].tobytes().decode(errors="each_byte")
            for start, end in zip(splits, splits[1:])
        )
