import os

import pytest


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Rows that a corpus may hold: nulls in any column, blank and very long texts, repeated rows, clashing names."""
    long_text = "One very long text of plain words. " * 4000
    rows = [(1, None, "a", 0.5, "x"), (2, "", None, None, None), (3, " \n\t ", "b", 1.0, "y"), (4, long_text, "a", 0.1, "z"),
            (None, "A text without an id, but with enough words.", "b", 0.2, "w"), (5, "short", "c", 0.3, "v"),
            (5, "short", "c", 0.3, "v"), (6, "漢字かな交じり文 ½ \U0001f600", "c", 0.3, "v")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score double, lang_pred string")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
