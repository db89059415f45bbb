"""Tests for byte-pair encoding: parity with tiktoken and encode/decode round trips."""

import hashlib
import random
import struct

import pytest
import tiktoken
from pyspark.sql import functions as F

from haulview.llm.bpe import LONG_WORD_BYTES, SPLIT_PATTERN, BytePairTokenizer
from haulview.llm.queries import token_digests
from haulview.llm.vocabulary import read_ranks
from tests.llm.corpora import (
    sorted_tuples,
    edge_case_documents,
    write_corpus_table,
    build_document_table,
)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_token_ids_match_tiktoken_on_split_edge_cases(documents, ranks, expected_ids):
    fragments = [
        *"aesStl'  \n\n\t\r1².!é\xa0\x85　\x1c\0語🚚",
        "'re",
        "'ll",
        " the",
        "́",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)]
    for length in (LONG_WORD_BYTES, LONG_WORD_BYTES + 1, 700):
        texts += [
            "".join(rng.choices(alphabet, k=length))
            for alphabet in ("a", "ab", "the", " ")
        ]
    tokenizer = BytePairTokenizer(ranks)
    encoded_df = documents(enumerate(texts)).select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    rows = encoded_df.withColumn("decoded", tokenizer.decode("ids")).collect()
    assert len(rows) == len(texts)
    for doc_id, ids, decoded in rows:
        assert (ids, decoded) == (expected_ids(texts[doc_id]), texts[doc_id].encode())


def test_trailing_spaces_do_not_leak_into_next_row(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"  ": 256}
    texts_df = spark.range(0, 1, 1, 1).select(
        F.explode(F.lit(["a  ", "b"])).alias("text")
    )
    encoded_df = texts_df.select(BytePairTokenizer(ranks).encode("text"))
    assert encoded_df.collect() == [([97, 256],), ([98],)]


@pytest.mark.parametrize("rows", [edge_case_documents(), []], ids=["odd", "empty"])
def test_digests_cover_full_text(spark, tmp_path, expected_ids, rows):
    def expected_digests(doc_id, text):
        ids = expected_ids(text)
        payloads = (struct.pack(f"<{len(ids)}I", *ids), (text or "").encode())
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    write_corpus_table(spark, tmp_path, build_document_table(rows))
    actual = token_digests(spark, tmp_path).collect()
    assert sorted_tuples(actual) == sorted_tuples(
        expected_digests(*row) for row in rows
    )


def test_decode_accepts_null_and_partial_utf8_but_rejects_unknown_ids(spark, ranks):
    decode = BytePairTokenizer(ranks).decode
    ids_df = spark.createDataFrame(
        [(None,), ([ranks[b"\xc3"]],)], "ids array<int>"
    ).coalesce(1)
    assert ids_df.select(decode("ids")).collect() == [(b"",), (b"\xc3",)]
    with pytest.raises(Exception, match="1 token ids are not in the vocabulary"):
        spark.range(0, 1, 1, 1).select(decode(F.lit([5, len(ranks)]))).collect()


def test_rejects_vocabulary_missing_single_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="byte-level"):
        read_ranks(tmp_path / "ranks")
