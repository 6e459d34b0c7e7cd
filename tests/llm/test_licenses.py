"""Test license notice matching and license inheritance."""

import math
import textwrap

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, prose
from turnwise.llm.license_templates import TEMPLATES
from turnwise.llm.licenses import scan_licenses

FILES_SCHEMA = "doc_id LONG, path STRING, text STRING"


def make_file_with_header(notice):
    lines = [
        "Copyright 2020 Made-up Company. All rights reserved.",
        "",
        *textwrap.wrap(notice, 70),
    ]
    return "".join(f"# {line}\n" for line in lines) + "\n" + prose(1)


def test_identifies_each_template_at_any_position(spark):
    cases = [
        (name, f"{prose(2)}\n{notice}\n{prose(3)}")
        for name, texts in TEMPLATES.items()
        for notice in texts
    ]
    cases += [
        (name, make_file_with_header(texts[-1]))
        for name, texts in TEMPLATES.items()
        if len(texts[-1]) > 150
    ]
    cases += [
        ("MIT", EDGE_CASE_TEXTS[-1] + "\nReleased under the MIT license"),
        (None, "Mit. Nd. The public is free."),
    ]
    files = spark.createDataFrame(
        [(i, f"{i}.py", text) for i, (_, text) in enumerate(cases)], FILES_SCHEMA
    )
    assert collect_by_id(scan_licenses(files), "license") == dict(
        enumerate(name for name, _ in cases)
    )


def test_computes_tf_idf_cosine_similarity(spark):
    templates = {"A": ["red green green"], "B": ["red blue"]}
    common_idf = 1
    rare_idf = 1 + math.log(3 / 2)
    unseen_idf = 1 + math.log(3)
    repeated_tf = 1 + math.log(2)
    expected = (
        repeated_tf * common_idf**2 + repeated_tf * rare_idf**2
    ) / math.hypot(common_idf, repeated_tf * rare_idf)
    expected /= math.hypot(repeated_tf * common_idf, rare_idf, unseen_idf)
    row = scan_licenses(
        spark.createDataFrame([(1, "x", "Red, red green: pink")], FILES_SCHEMA),
        templates,
        0.5,
    ).first()
    assert (row.license, row.cosine) == ("A", pytest.approx(expected))


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(spark.createDataFrame([], FILES_SCHEMA)).count() == 0
