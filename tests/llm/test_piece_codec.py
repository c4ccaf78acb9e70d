import random
import struct

import pytest
import sentencepiece

from tests.llm.support import (
    assert_columns_preserved,
    documents,
    generate_text,
    tokenizer_path,
    with_clashing_columns,
)
from tests.support import get_executed_plan, collect_rows
from tillhouse.llm.piece_codec import decode_pieces, encode_pieces
from tillhouse.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)

TEXT_FRAGMENTS = [
    " ",
    " ",
    " " * 7,
    "\n",
    "\r",
    "\0",
    *"▁ a b ab the ing ā é 7 <s> <0x41> 🦄 日".split(),
]


@pytest.fixture
def model_file():
    return tokenizer_path("piece_bpe_32k.model")


def generate_edge_case_texts(count):
    rng = random.Random(1)
    return ["".join(rng.choices(TEXT_FRAGMENTS, k=n % 20)) for n in range(count)] + [
        " " * n + "a" for n in range(70)
    ]


def field(field_number, payload):
    """Encode a protobuf field: a varint for an integer, or a length-delimited field for bytes."""

    def encode_varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    if isinstance(payload, int):
        return encode_varint(field_number << 3) + encode_varint(payload)
    return encode_varint(field_number << 3 | 2) + encode_varint(len(payload)) + payload


def write_synthetic_model(path, model_type, byte_fallback, remove_extra_whitespaces):
    """Write a SentencePiece model file with a synthetic vocabulary and return its path."""
    scores = {
        "▁": -2.1,
        "a": -3.2,
        "b": -3.7,
        "ab": -4.3,
        "▁a": -4.95,
        "ba": -9.1,
        "▁ab": -5.77,
    }
    scores |= dict.fromkeys("the", -6)
    pieces = [
        ("<unk>", 0, UNKNOWN),
        ("<s>", 0, CONTROL),
        ("</s>", 0, CONTROL),
        ("ing", 0, USER_DEFINED),
    ]
    pieces += [(f"<0x{n:02X}>", 0, BYTE) for n in range(256 * byte_fallback)]
    pieces += [(piece, score, NORMAL) for piece, score in scores.items()]
    serialized_pieces = [
        field(
            1,
            field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + field(3, piece_type),
        )
        for text, score, piece_type in pieces
    ]
    trainer_spec = field(3, model_type) + field(35, byte_fallback)
    normalizer_spec = field(1, b"identity") + field(4, remove_extra_whitespaces)
    path.write_bytes(
        b"".join(
            [*serialized_pieces, field(2, trainer_spec), field(3, normalizer_spec)]
        )
    )
    return str(path)


def assert_matches_sentencepiece(spark, model_file, texts):
    reference = sentencepiece.SentencePieceProcessor(model_file=model_file)
    expected = [
        (n, ids, True, reference.decode(ids) == texts[n])
        for n, ids in enumerate(reference.encode(texts))
    ]
    encoded_df = encode_pieces(documents(spark, enumerate(texts)), model_file)
    assert collect_rows(encoded_df, "doc_id", "ids", "parity", "round_trip") == expected

    rng = random.Random(2)
    vocab_size = reference.vocab_size()
    edge_case_ids = [
        0,
        1,
        reference.piece_to_id("▁"),
        *(n % vocab_size for n in (35, 198, 172)),
    ]
    id_sequences = [
        [
            rng.choice(
                [*edge_case_ids, rng.randrange(vocab_size), vocab_size - 1 - n % 9]
            )
            for _ in range(n % 7)
        ]
        for n in range(1_000)
    ]
    id_sequences += [row[1] for row in expected]
    decoded_df = decode_pieces(
        spark.createDataFrame(list(enumerate(id_sequences)), "n int, ids array<int>"),
        model_file,
    )
    assert collect_rows(decoded_df, "n", "text") == [
        (n, reference.decode(ids)) for n, ids in enumerate(id_sequences)
    ]


def test_pretrained_model_matches_sentencepiece(spark, model_file):
    assert_matches_sentencepiece(
        spark, model_file, [*generate_edge_case_texts(3_000), generate_text(1, 100_000)]
    )


@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "bpe"])
@pytest.mark.parametrize("byte_fallback, tidy", [(1, 0), (0, 1)])
def test_synthetic_models_match_sentencepiece(
    spark, tmp_path, model_type, byte_fallback, tidy
):
    model_file = write_synthetic_model(
        tmp_path / "made.model", model_type, byte_fallback, tidy
    )
    assert_matches_sentencepiece(spark, model_file, generate_edge_case_texts(600))


def test_rebuilt_tokenizer_matches_sentencepiece_on_unsplit_texts(model_file):
    texts = generate_edge_case_texts(2_000)
    actual = [
        encoding.ids
        for encoding in PieceModel.read(model_file).tokenizer().encode_batch(texts)
    ]
    assert actual == sentencepiece.SentencePieceProcessor(model_file=model_file).encode(
        texts
    )


def test_backend_mismatch_is_flagged_and_reference_ids_are_used(
    spark, model_file, monkeypatch
):
    tokenizer_without_prefix = PieceModel.read(model_file).tokenizer()
    tokenizer_without_prefix.normalizer = None
    monkeypatch.setattr(PieceModel, "tokenizer", lambda _: tokenizer_without_prefix)
    expected_ids = sentencepiece.SentencePieceProcessor(model_file=model_file).encode(
        "a text"
    )
    assert collect_rows(
        encode_pieces(documents(spark, [(1, "a text")]), model_file), "ids", "parity"
    ) == [(expected_ids, False)]


def test_handles_edge_case_rows_column_name_collisions_and_empty_input(
    spark, model_file
):
    docs = with_clashing_columns(
        documents(spark, [(1, None), (2, ""), (None, "a"), (None, "a")]),
        "ids",
        "parity",
    )
    encoded_df = encode_pieces(docs, model_file)
    assert collect_rows(encoded_df, "doc_id", "ids", "round_trip") == [
        (1, [], True),
        (2, [], True),
        *[(None, [264], True)] * 2,
    ]
    assert_columns_preserved(encoded_df)
    assert encode_pieces(documents(spark, []), model_file).collect() == []
    edge_case_df = spark.createDataFrame(
        [(1, None), (2, []), (3, [264, None, -1, 2**40])], "n int, ids array<long>"
    )
    assert collect_rows(decode_pieces(edge_case_df, model_file), "n", "text") == [
        (1, None),
        (2, ""),
        (3, "a" + " ⁇ " * 3),
    ]


def test_encoding_plan_has_one_python_udf_call_and_no_shuffle(spark, model_file):
    plan = get_executed_plan(
        encode_pieces(spark.range(3).selectExpr("string(id) AS text"), model_file)
    )
    assert plan.count("encode(") == 1 and "Exchange" not in plan


def test_rejects_unsupported_model_type(tmp_path):
    with pytest.raises(ValueError, match="not a unigram or BPE model"):
        PieceModel.read(write_synthetic_model(tmp_path / "words.model", 3, 0, 1))
