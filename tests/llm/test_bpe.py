"""Tests for BPE pre-tokenisation, encoding and decoding, checked against a reference regex and tiktoken."""

import hashlib
import os
from itertools import pairwise, product

import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql.functions import col

from millrace.llm import queries
from millrace.llm.arrays import text_bytes
from millrace.llm.bpe import BytePairEncoding, read_ranks
from millrace.llm.pretokenise import Pretokeniser
from millrace.sources.tables import read_table
from tests.llm.corpus import make_documents, make_edge_case_rows, generate_text
from tests.support import to_sorted_tuples, column, get_executed_plan, table

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def load_ranks(filename: str) -> dict[bytes, int]:
    return read_ranks(f"{os.environ['TOKENIZER_DIR']}/{filename}")


def make_reference_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_pretokeniser_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for size in range(6)
        for chars in product("'slreé7. \n", repeat=size)
    ]
    texts += ["'s" * 500, "'" * 99 + "ll", "'S 'VE'd'm't've　 x\x85\x1c ²½"]
    packed = text_bytes(pa.array(texts))
    offsets = [*Pretokeniser().piece_starts(packed), len(packed.values)]
    data = packed.values.tobytes()
    expected = [piece for text in texts for piece in regex.findall(PATTERN, text)]
    assert [data[start:end].decode() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("name", [queries.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_rows_match_tiktoken_and_round_trip(spark, name):
    ranks = load_ranks(name)
    unicode_text = " ".join(map(chr, range(0, 0xD800, 7))) + "".join(
        map(chr, range(0x1F000, 0x20100, 3))
    )
    texts = [
        unicode_text,
        "<|endoftext|>",
        generate_text(1, 900).replace(" ", ""),
        " " * 1000 + "a",
        "=" * 256,
        "=" * 257,
    ]
    input_rows = [*enumerate(texts), *make_edge_case_rows()]
    encoding = BytePairEncoding(spark, ranks)
    reference = make_reference_encoding(ranks)
    tokenised_df = encoding.tokenise(
        make_documents(spark, input_rows).withColumn("original", col("text"))
    )
    assert "Exchange" not in get_executed_plan(tokenised_df.select("n_tokens"))

    rows = tokenised_df.withColumn(
        "decoded", encoding.decode(col("token_ids"))
    ).collect()
    assert len(rows) == len(input_rows)
    for row in rows:
        text = row.original or ""
        assert (row.token_ids, row.n_tokens) == (
            reference.encode_ordinary(text),
            len(row.token_ids),
        )
        assert (row.decoded, row.tokens) == (text.encode(), "tokens")
        spans = pairwise([*row.token_offsets, len(row.decoded)])
        assert [
            row.decoded[start:end] for start, end in spans
        ] == reference.decode_tokens_bytes(row.token_ids)


def test_token_unreachable_by_merges_only_matches_whole_piece(spark):
    encoding = BytePairEncoding(spark, BYTE_RANKS | {b"abc": 300})
    token_ids_df = encoding.tokenise(
        make_documents(spark, [(1, "abc"), (2, "abcd")])
    ).select("doc_id", "token_ids")
    assert to_sorted_tuples(token_ids_df) == [(1, (300,)), (2, (97, 98, 99, 100))]
    decode_input_df = table(
        spark,
        "ids array<int>",
        list(zip([[300, 33], [], None, [None], [299], [-1], [301]])),
    )
    assert column(
        decode_input_df.select(encoding.decode(col("ids")).alias("bytes")), "bytes"
    ) == [None] * 5 + [b"", b"abc!"]
    assert encoding.tokenise(make_documents(spark, [])).collect() == []


def test_round_trip_matches_tiktoken_on_sample_documents(spark, sample_tables):
    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encode = make_reference_encoding(load_ranks(queries.RANKS_FILE)).encode_ordinary
    rows = [
        (row.doc_id, row.text, encode(row.text))
        for row in read_table(spark, sample_tables, "documents").collect()
    ]
    expected = [
        (doc_id, len(ids), hash_text(" ".join(map(str, ids))), hash_text(text))
        for doc_id, text, ids in rows
    ]
    assert to_sorted_tuples(
        queries.bpe_round_trip(spark, sample_tables)
    ) == to_sorted_tuples(expected)
