import os

import pytest

from censuskit.llm.queries import tokenizer_file
from censuskit.llm.shared import ship_package


@pytest.fixture(scope="session")
def spark(spark):
    ship_package(spark)
    return spark


@pytest.fixture(scope="session")
def documents(spark):
    """Documents made up for the tests: (doc_id, text), with a column whose name clashes with helper names."""

    def build(rows):
        return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, _key string")

    return build


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def byte_bpe():
    return tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def word_bpe():
    return tokenizer_file("word_bpe_49k.json")
