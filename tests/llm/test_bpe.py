"""Test the backtracking BPE encoder against tiktoken, and token statistics against a pure-Python reference."""

import base64
import hashlib
import math
import os
import struct
import time

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)
from turnwise.llm import bpe, queries, token_counts

TEXTS = [
    *EDGE_CASE_TEXTS,
    "<|endoftext|> it's  12345 ways'll\n\n  ",
    "=" * 999,
    prose(1),
    prose(1),
    prose(2, 30),
]


def load_ranks(filename):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], filename), "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }


def make_encoder_pair(ranks):
    encoder = bpe.Encoder(bpe.build_encoder_tables(ranks))
    reference = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return (
        lambda text: memoryview(encoder.encode(text)).cast("I").tolist(),
        reference.encode_ordinary,
    )


@pytest.fixture(
    scope="module", params=[bpe.DEFAULT_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request):
    return make_encoder_pair(load_ranks(request.param))


@pytest.fixture(scope="module")
def expected_ids():
    return make_encoder_pair(load_ranks(bpe.DEFAULT_RANKS_FILE))[1]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return bpe.Tokenizer.load(spark)


@settings(deadline=None, max_examples=400)
@given(
    text=st.text(
        st.sampled_from("aeinrst '\n\x1c\x85.=0é")
        | st.characters(exclude_categories=["Cs", "Cn"])
    )
)
def test_matches_tiktoken_on_arbitrary_text(encoders, text):
    encode, reference_encode = encoders
    assert encode(text) == reference_encode(text)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=40),
)
def test_matches_tiktoken_with_unreachable_tokens_and_out_of_order_ranks(tokens, text):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        token.encode(): 256 + i for i, token in enumerate(tokens)
    }
    encode, reference_encode = make_encoder_pair(ranks)
    assert encode(text) == reference_encode(text)


def test_encodes_very_long_word_in_linear_time(encoders):
    encode, reference_encode = encoders
    assert encode("abba" * 2000) == reference_encode("abba" * 2000)
    start_time = time.process_time()
    encode("a" * 300_000)
    assert time.process_time() - start_time < 5


def test_edge_cases_round_trip_in_array_and_packed_formats(
    spark, tokenizer, expected_ids
):
    text = col("text")
    docs = with_conflicting_columns(documents(spark, TEXTS))
    encoded = docs.withColumns(
        {"ids": tokenizer.encode(text), "packed": tokenizer.encode_packed(text)}
    )
    decoded = encoded.withColumns(
        {name + "_back": tokenizer.decode(col(name)) for name in ("ids", "packed")}
    )
    for row in decoded.collect():
        assert row.ids == expected_ids(row.text or "")
        assert row.ids_back == row.packed_back == (row.text or "").encode()


def test_only_invalid_utf8_fails_round_trip(spark, tokenizer):
    # The last text is synthetic and deliberately corrupted.
    docs = spark.sql(
        "SELECT * FROM VALUES (1, NULL), (2, 'a b'), (3, string(X'61FF')) AS docs(doc_id, text)"
    )
    encoded = bpe.with_token_ids(with_conflicting_columns(docs), tokenizer)[
        "doc_id", "n_tokens", "round_trips"
    ]
    assert sorted(map(tuple, encoded.collect())) == [
        (1, 0, True),
        (2, 2, True),
        (3, 2, False),
    ]


def test_encode_and_decode_share_one_python_eval_node(spark, tokenizer, capsys):
    bpe.with_token_ids(documents(spark, TEXTS), tokenizer).explain()
    assert capsys.readouterr().out.count("EvalPython") == 1


def test_null_ids_decode_to_empty_bytes_and_unknown_ids_raise(spark, tokenizer):
    assert (
        spark.range(1).select(tokenizer.decode(lit(None).cast("array<int>"))).first()[0]
        == b""
    )
    with pytest.raises(PythonException):
        spark.range(1).select(tokenizer.decode(lit([10**6]))).collect()


def test_sample_document_digests_match_reference(spark, data_dir, duck, expected_ids):
    def build_expected_row(doc_id, text):
        ids = expected_ids(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        return doc_id, len(ids), *digests

    texts = duck.sql(
        f"SELECT doc_id, text FROM '{data_dir}/documents.parquet' ORDER BY doc_id"
    ).fetchall()
    expected = [build_expected_row(*row) for row in texts]
    assert (
        sorted(map(tuple, queries.encode_documents(spark, data_dir).collect()))
        == expected
    )
    assert queries.count_tokens(spark, data_dir).first().total_tokens == sum(
        row[1] for row in expected
    )


def test_histogram_yields_totals_quantiles_and_truncation_stats(
    spark, tokenizer, expected_ids, monkeypatch
):
    monkeypatch.setattr(token_counts, "BLOCK_LENGTHS", 16)
    lengths = sorted(len(expected_ids(text or "")) for text in TEXTS)
    histogram = token_counts.length_histogram(
        with_conflicting_columns(documents(spark, TEXTS)), tokenizer
    )

    def get_stats(limit):
        n_kept = sum(min(n, limit) for n in lengths)
        return limit, n_kept, sum(lengths) - n_kept, sum(n > limit for n in lengths)

    assert tuple(token_counts.corpus_totals(histogram).first()) == (
        len(lengths),
        sum(lengths),
        lengths[-1],
    )
    assert collect_by_id(histogram, "truncated_tokens", "n_tokens") == {
        n: get_stats(n)[1] for n in lengths
    }
    for limits, expected_limits in [
        (None, range(lengths[-1] + 1)),
        ([0, 7, 10**7], [0, 7, 10**7]),
    ]:
        assert sorted(
            map(tuple, token_counts.truncated_totals(histogram, limits).collect())
        ) == [*map(get_stats, expected_limits)]
    quantiles = [0, 0.25, 0.5, 0.9, 1]
    expected = {q: lengths[max(math.ceil(q * len(lengths)), 1) - 1] for q in quantiles}
    assert (
        dict(token_counts.length_quantiles(histogram, quantiles).collect()) == expected
    )


def test_count_tokens_reports_quantiles_and_all_context_limits(
    spark, expected_ids, tmp_path
):
    texts = [None, "a", prose(1), prose(1), prose(2, 30)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    lengths = sorted(len(expected_ids(text or "")) for text in texts)
    rows = sorted(queries.count_tokens(spark, str(tmp_path)).collect())
    assert [(row.n_tokens, row.n_docs) for row in rows] == [
        (n, lengths.count(n)) for n in sorted(set(lengths))
    ]
    expected = {
        q: lengths[max(math.ceil(q * 5), 1) - 1]
        for q in token_counts.REPORTED_QUANTILES
    }
    assert {q: row.n_tokens for row in rows for q in row.quantiles} == expected
    totals = [sum(min(n, limit) for n in lengths) for limit in range(lengths[-1] + 1)]
    assert [tuple(stats) for row in rows for stats in row.context_limits] == [
        (limit, n_kept, sum(lengths) - n_kept, sum(n > limit for n in lengths))
        for limit, n_kept in enumerate(totals)
    ]


def test_empty_corpus_has_empty_histogram(spark, tokenizer):
    histogram = token_counts.length_histogram(documents(spark, []), tokenizer)
    assert histogram.count() == 0 and tuple(
        token_counts.corpus_totals(histogram).first()
    ) == (0, 0, None)
