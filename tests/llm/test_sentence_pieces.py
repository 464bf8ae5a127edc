import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tallyworks.llm import queries
from tallyworks.llm.sentence_pieces import DEFAULT_MODEL, PieceCodec, PieceTokenizer
from tallyworks.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df


@pytest.fixture(scope="module")
def model() -> bytes:
    return (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library(model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def test_encode_and_decode_match_sentencepiece(spark, library):
    rng = random.Random(9)
    texts = EDGE_CASE_TEXTS + [
        "  lead",
        "trail  ",
        " " * 100,
        "▁marked ▁",
        "<s></s><unk><0x41>",
        "a" * 50_000,
        "=" * 33,
    ]
    texts += [
        generate_text(rng, 50_000),
        generate_text(rng, 2000).replace(" ", ""),
        "\U0010ffff� 2024 ﬁ",
        "same",
        "same",
    ]
    texts += [
        "".join(rng.choices("aaeeinrst   \n.-é中\U0001f9ff", k=rng.randint(1, 200)))
        for _ in range(200)
    ]
    tokenizer = PieceTokenizer.load(spark, check=False)
    rows = collect_sorted_by_id(
        tokenizer.encode(
            with_conflicting_columns(documents(spark, texts)), decoded=True
        )
    )
    expected = [library.encode(text or "", add_eos=True) for text in texts]
    assert [row.token_ids for row in rows] == expected
    assert [row.decoded for row in rows] == library.decode(expected)
    assert [row.decoded for row in rows] == [
        (text or "").replace("▁", " ") for text in texts
    ]
    assert_conflicting_columns_preserved(rows)


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library):
    rng = random.Random(10)
    candidate_ids = [
        0,
        1,
        2,
        35,
        259,
        264,
        28705,
        198,
        172,
        229,
        153,
        132,
        243,
        162,
        9000,
    ]
    id_lists = [rng.choices(candidate_ids, k=rng.randint(1, 8)) for _ in range(1500)]
    df = make_df(
        spark,
        "doc_id BIGINT, token_ids ARRAY<INT>",
        enumerate([*id_lists, None, [], [None, 264]]),
    )
    decoded = [
        row.decoded
        for row in collect_sorted_by_id(PieceTokenizer.load(spark).decode(df))
    ]
    assert decoded == [*library.decode(id_lists), "", "", "a"]


def test_bos_and_eos_tokens_are_optional(spark, library):
    tokenizer = PieceTokenizer.load(spark, start_id=True, end_id=False)
    rows = collect_sorted_by_id(tokenizer.encode(documents(spark, [None, "a cat"])))
    assert [row.token_ids for row in rows] == [[1], [1, *library.encode("a cat")]]
    assert tokenizer.encode(documents(spark, [])).isEmpty()


def test_heap_merge_matches_vectorized_merge(model):
    codec = PieceCodec(model)
    symbols = codec.symbols[
        np.random.default_rng(0).choice([ord(char) for char in "▁▁aenrt"], (500, 20))
    ]
    for row, merged in zip(symbols.tolist(), codec.merge_side_by_side(symbols)):
        assert [symbol for symbol in codec.merge_by_heap(row) if symbol >= 0] == merged[
            merged >= 0
        ].tolist()


def test_codec_checks_raise_on_mismatch(model):
    codec = PieceCodec(model)
    with pytest.raises(ValueError, match="ids differ"):
        codec.check_encoded(["a cat"], codec.encode(["a dog"]))
    with pytest.raises(ValueError, match="texts differ"):
        codec.check_decoded(codec.encode(["a dog"]), ["a cat"])


def test_query_hashes_token_ids_and_decoded_text(spark, sample_tables, library):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    id_lists = library.encode(
        [
            doc.text
            for doc in collect_sorted_by_id(DOCUMENTS.read(spark, sample_tables))
        ],
        add_eos=True,
    )
    expected = [
        (len(ids), hash_text(" ".join(map(str, ids))), hash_text(library.decode(ids)))
        for ids in id_lists
    ]
    assert [
        row[1:]
        for row in collect_sorted_by_id(queries.token_round_trips(spark, sample_tables))
    ] == expected
