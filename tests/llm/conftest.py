import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def texts(spark):
    """A function from texts to a table of documents, with a column whose name clashes."""

    def make(*values, first=0):
        rows = [(first + i, v, i) for i, v in enumerate(values)]
        return spark.createDataFrame(rows, "doc_id long, text string, start int")

    return make
