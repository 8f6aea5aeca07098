"""Rows that every corpus operator must take: nulls, blank and long texts, repeats, clashing column names."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key long, size int, _row string"


@pytest.fixture()
def odd_docs(spark):
    words = " ".join(f"word{i % 977}" for i in range(30000))
    texts = [None, "", " \n\t ", "one", words, "same text here again " * 5, "same text here again " * 5, "é ü ß ñ", " x y"]
    rows = [(i, t, "en" if i % 2 else None, "a" if i % 3 else None, None, 7, 1, "x") for i, t in enumerate(texts)]
    rows += [rows[5], (None, "no id", None, None, 3, None, None, None), (None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
