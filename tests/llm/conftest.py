"""Small corpora that the tests build; texts, labels and vectors are made up for them."""

import pytest


@pytest.fixture
def documents(spark):
    def build(texts):
        rows = [(i, t, None, None, None) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return build
