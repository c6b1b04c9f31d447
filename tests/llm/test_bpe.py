import hashlib
import random
import string
from itertools import product

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from bidledger.llm import bpe, queries, recipe
from tests.llm.corpus import CLASHING_COLUMNS, documents, generate_text, table
from tests.support import assert_same_rows, read_table

EDGE_CASE_TEXTS = [
    "Hello, wörld! It's 12345 o'clock. We'LL   see\n\n\tyou  \r\n",
    "数据处理 𝒜👩‍👩‍👧 e\u0301 \x00\x1c\x85\u00a0\u2028 <|endoftext|>",
    "aaaaa " + "a" * 50_001 + " " * 3000 + "=-" * 900,
    generate_text(1, 300).replace(" ", ""),
    generate_text(2, 100_000),
    "".join(random.Random(3).choices(string.ascii_letters, k=100_000)),
    "",
    None,
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary(recipe.RANK_FILE)


def make_reference_encoder(vocabulary):
    """Return a function that encodes text to packed token ids using tiktoken."""
    ranks = dict(
        zip(vocabulary.tokens["bytes"].to_pylist(), vocabulary.tokens["id"].to_pylist())
    )
    encoding = tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


def test_edge_cases_match_tiktoken_and_round_trip(spark, vocabulary):
    rows = [*enumerate(EDGE_CASE_TEXTS), (0, EDGE_CASE_TEXTS[0]), (None, "x")]
    reference_encode = make_reference_encoder(vocabulary)
    docs = documents(spark, rows).withColumn("n_tokens", F.lit("stale"))

    encoded = bpe.encode(docs, vocabulary, round_trip=True)

    expected = [
        (
            len(reference_encode(text)) // 4,
            reference_encode(text),
            (text or "").encode(),
        )
        for _, text in rows
    ]
    assert_same_rows(
        encoded,
        [
            (*row, None, *CLASHING_COLUMNS, *result)
            for row, result in zip(rows, expected)
        ],
    )


@pytest.mark.parametrize("seed", range(4))
def test_random_merge_ranks_match_tiktoken(seed, monkeypatch):
    rng = random.Random(seed)
    tokens = rng.sample(
        [bytes(token) for size in (2, 3, 4) for token in product(b"ab", repeat=size)],
        18,
    )
    random_vocab = bpe.build_vocabulary(
        {
            token: rank
            for rank, token in enumerate([*map(int.to_bytes, range(256)), *tokens])
        }
    )
    texts = [
        "".join(rng.choices("ab", [3, 1], k=length))
        for length in (*range(1, 12), 64, 65, 150) * 8
    ]
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 10)

    codec = bpe.Codec(*random_vocab)
    for batch in (texts[:50], texts[40:]):
        assert codec.encode(batch).to_pylist() == list(
            map(make_reference_encoder(random_vocab), batch)
        )


def test_null_truncated_or_unknown_ids_decode_to_null(spark, vocabulary):
    valid_ids = make_reference_encoder(vocabulary)("héllo world")
    cases = [
        (valid_ids, "héllo world".encode()),
        (b"", b""),
        (None, None),
        (valid_ids[:-1], None),
        (valid_ids + b"\xff" * 4, None),
    ]
    assert_same_rows(
        bpe.decode(table(spark, cases, "token_ids binary"), vocabulary), cases
    )


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.build_vocabulary({b"a": 0})


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []


def test_sample_corpus_digests_match_tiktoken(spark, sample_dir, vocabulary):
    reference_encode = make_reference_encoder(vocabulary)
    expected = []
    for row in read_table(sample_dir, "documents"):
        contents = reference_encode(row["text"]), row["text"].encode()
        expected.append(
            (
                row["doc_id"],
                len(contents[0]) // 4,
                *(hashlib.sha256(c).hexdigest() for c in contents),
            )
        )
    assert_same_rows(queries.token_digests(spark, sample_dir), expected)
