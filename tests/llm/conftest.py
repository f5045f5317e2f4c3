import os

import pytest


@pytest.fixture(scope="session")
def rank_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@pytest.fixture(scope="session")
def rows(spark):
    """Builds a small documents table; ``extra`` columns clash with names that operators use."""

    def build(texts, first=0):
        data = [(first + i, text, "x", i) for i, text in enumerate(texts)]
        return spark.createDataFrame(data, "doc_id long, text string, block string, n_words long")

    return build
