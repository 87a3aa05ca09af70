"""Small document tables for the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_dir, spark

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string"


def docs(spark, texts, lang="en", source="web"):
    """A documents table with one row per text and an extra column named like internal ones."""
    rows = [(i, t, lang, source, None if t is None else len(t), "extra")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return path if os.path.isdir(path) else data_dir("sf0.001")
