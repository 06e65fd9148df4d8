"""Test n-best segmentation against brute-force enumeration and SentencePiece. All texts are synthetic."""

import random
import struct
import tracemalloc
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tagtide.llm import queries, tokenization
from tagtide.llm.piece_model import SCORE_UNIT, PieceModel, default_model_path
from tagtide.llm.tokenization import (
    decode,
    encode_documents,
    encode_texts,
    segmentation,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents,
    random_prose,
)
from tests.support import create_df


@pytest.fixture(scope="module")
def model():
    return PieceModel()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=default_model_path())


@pytest.fixture(scope="module")
def unigram_path(tmp_path_factory):
    """Write a synthetic unigram model over the letters a and b as hand-encoded protobuf and return its path."""
    rng = random.Random(4)
    subwords = [
        "".join(letters)
        for length in (1, 2, 3)
        for letters in product("ab", repeat=length)
    ]
    pieces = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3)]
    pieces += [
        (piece, -rng.uniform(1, 6), 1)
        for piece in ["▁", *subwords, *("▁" + subword for subword in subwords)]
    ]

    def encode_field(tag, payload):
        return bytes([tag, len(payload)]) + payload

    def encode_piece(piece, score, piece_type):
        return encode_field(
            0x0A,
            encode_field(0x0A, piece.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    path = tmp_path_factory.mktemp("pieces") / "unigram.model"
    path.write_bytes(b"".join(encode_piece(*piece) for piece in pieces))
    return str(path)


def get_ranked_segmentations(spark, texts, model, n_best):
    """Return each text's n-best segmentations as (score, token IDs) pairs."""
    encoded_df = encode_documents(
        create_documents(spark, texts), model, n_best
    ).withColumns(
        {
            "scores": F.array_prepend("alternatives.score", F.col("score")),
            "ways": F.array_compact(F.array(*map(segmentation, range(n_best + 1)))),
        }
    )
    return [
        list(zip(scores, segmentations, strict=True))
        for scores, segmentations in collect_by_doc_id(encoded_df, "scores", "ways")
    ]


def test_n_best_segmentations_match_brute_force(spark, model, library):
    def enumerate_segmentations(text):
        if not text:
            yield []
        for length in range(1, len(text) + 1):
            if (
                piece_id := library.piece_to_id(text[:length].replace(" ", "▁"))
            ) != library.unk_id():
                yield from (
                    [piece_id, *suffix_ids]
                    for suffix_ids in enumerate_segmentations(text[length:])
                )

    texts = [
        "I",
        "the theory",
        "in in in in",
        "a  été, 42",
        "Unhappiness",
        "aaaaaaaaaaaa",
        "7",
        "to be or no",
    ]
    for text, actual in zip(texts, get_ranked_segmentations(spark, texts, model, 6)):
        scores = {
            tuple(ids): model.scores[ids].sum() * SCORE_UNIT
            for ids in enumerate_segmentations(" " + text)
        }
        assert [score for score, _ in actual] == sorted(scores.values(), reverse=True)[
            :6
        ]
        assert [scores.pop(tuple(ids)) for _, ids in actual] == [
            score for score, _ in actual
        ]


def test_unigram_n_best_matches_sentencepiece(spark, unigram_path):
    rng = random.Random(5)
    processor = SentencePieceProcessor(model_file=unigram_path)
    texts = [
        "a" + "".join(rng.choices("aabb ", k=rng.randint(0, 120))) for _ in range(60)
    ]
    for text, actual in zip(
        texts, get_ranked_segmentations(spark, texts, PieceModel(unigram_path), 8)
    ):
        expected = [
            sum(map(processor.get_score, ids))
            for ids in processor.nbest_encode_as_ids(text, 8)
        ]
        assert [score for score, _ in actual] == pytest.approx(expected, abs=1e-3)
        assert [
            sum(map(processor.get_score, ids)) for _, ids in actual
        ] == pytest.approx(expected, abs=1e-3)
        assert {processor.decode(ids) for _, ids in actual} == {" ".join(text.split())}


@settings(deadline=None)
@given(st.lists(st.text(), min_size=1, max_size=4))
def test_encoding_round_trips_arbitrary_text(model, library, texts):
    encoded = encode_texts(model, 3, pa.array(texts))
    assert all(encoded["is_lossless"].to_pylist())
    assert [
        library.decode(ids) if ids else "" for ids in encoded["token_ids"].to_pylist()
    ] == texts


def test_all_alternatives_round_trip_for_edge_case_and_long_texts(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> <0x41>▁<unk>",
        " two  spaces ",
        "ab" * 10_000,
        " " * 5000,
    ]
    texts.append(random_prose(random.Random(6), 100_000))
    encoded_df = encode_documents(create_documents(spark, texts), model, 3)
    segmentations_df = encoded_df.withColumn(
        "ids", F.explode(F.array_compact(F.array(*map(segmentation, range(3)))))
    )
    decoded_rows = segmentations_df.select(
        "doc_id", decode("ids", model).alias("decoded"), "is_lossless"
    ).collect()
    assert {tuple(row) for row in decoded_rows} == {
        (doc_id, text or "", True) for doc_id, text in enumerate(texts)
    }
    assert (
        collect_by_doc_id(encoded_df, "token_ids", "n_tokens", "score", "alternatives")[
            :2
        ]
        == [([], 0, 0.0, [])] * 2
    )


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab tion\n1é🧩")
        | st.text(st.characters(codec="utf-8", exclude_characters="▁")),
        min_size=1,
    )
)
def test_model_ids_match_sentencepiece(model, library, texts):
    encoded = encode_texts(model, 1, pa.array(texts), with_model_ids=True)
    assert encoded["model_ids"].to_pylist() == library.encode(texts)


def test_smaller_lattices_produce_same_result_with_less_memory(model, monkeypatch):
    rng = random.Random(7)
    texts = pa.array([random_prose(rng, 30_000), "", random_prose(rng, 40), "🧩"])

    def encode_and_measure_memory(lattice_bytes):
        monkeypatch.setattr(tokenization, "_LATTICE_BYTES", lattice_bytes)
        tracemalloc.start()
        try:
            encoded = encode_texts(model, 5, texts, with_model_ids=True)
            return (
                encoded | {"score": encoded["score"].tolist()},
                tracemalloc.get_traced_memory()[1],
            )
        finally:
            tracemalloc.stop()

    (unchunked, unchunked_peak), (chunked, chunked_peak) = map(
        encode_and_measure_memory, (1 << 30, 1 << 16)
    )
    assert chunked == unchunked and chunked_peak < unchunked_peak / 2


def test_decode_handles_null_special_and_invalid_ids(spark, model, library):
    hello_ids = library.encode("hello")
    unk_text = library.decode([library.unk_id()])
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, None],
        [*hello_ids, -1],
        [*hello_ids, 10**6],
        [library.piece_to_id("<0xC3>")],
    ]
    decoded_df = create_df(
        spark, enumerate(id_lists), "doc_id int, ids array<int>"
    ).withColumn("text", decode("ids", model))
    assert collect_by_doc_id(decoded_df, "text") == [
        None,
        "",
        "hello",
        *["hello" + unk_text] * 3,
        "�",
    ]


def test_query_is_lossless_with_token_count_close_to_bpe(spark, data_dir, library):
    bpe_ids = library.encode(
        collect_by_doc_id(spark.read.parquet(f"{data_dir}/documents.parquet"), "text")
    )
    actual = collect_by_doc_id(
        queries.piece_encodings(spark, data_dir), "is_lossless", "n_tokens", "model_ids"
    )
    is_lossless, n_tokens, model_ids = zip(*actual)
    assert all(is_lossless) and list(model_ids) == bpe_ids
    assert sum(n_tokens) == pytest.approx(sum(map(len, bpe_ids)), rel=0.05)
