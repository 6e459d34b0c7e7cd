"""Test that vectorized word splitting and hashing match processing each text individually."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents
from turnwise.llm.tasks import SLICE_SIZE, make_arrow_udf
from turnwise.llm.text import Scanner, to_strings

SCANNER = Scanner()


@settings(deadline=None)
@given(
    st.lists(
        st.text(st.sampled_from("aAbé É1\n-") | st.characters(codec="utf-8")),
        min_size=1,
    )
)
def test_words_match_regex_and_hashes_are_position_independent(texts):
    chars = SCANNER.characters(texts)
    words = SCANNER.words(chars, chars.alphanumeric)
    joined = "\n".join(texts)
    actual = [joined[start:end] for start, end in zip(words.starts, words.ends)]
    expected = [
        (i, word)
        for i, text in enumerate(texts)
        for word in re.findall(r"[^\W_]+", text)
    ]
    assert list(zip(words.text, actual)) == expected
    casefolded = [
        chars.folded[start:end].tobytes()
        for start, end in zip(words.starts, words.ends)
    ]
    assert (
        len(set(casefolded))
        == len(set(words.hashes))
        == len(set(zip(casefolded, words.hashes)))
    )


def test_replaces_invalid_utf8_bytes():
    # The text is synthetic and deliberately corrupted.
    assert to_strings(pa.array([b"a\xffb", None]).view(pa.string())) == ["a�b", ""]


def test_arrow_udf_limits_slice_size_and_preserves_row_alignment(spark):
    def compute_lengths(texts):
        lengths = [len(text) for text in to_strings(texts)]
        assert sum(lengths[:-1]) <= SLICE_SIZE
        return pa.array(lengths)

    texts = [*EDGE_CASE_TEXTS, *("x" * (50_000 + i) for i in range(30))]
    result = documents(spark, texts).withColumn(
        "n", make_arrow_udf(lambda: compute_lengths, "BIGINT")(col("text"))
    )
    assert collect_by_id(result, "n") == {
        i: len(text or "") for i, text in enumerate(texts)
    }
