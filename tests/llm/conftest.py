import os

import pytest


@pytest.fixture(scope="session")
def rank_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.tiktoken"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts, with a column whose name an operator might use itself."""
    def build(texts):
        rows = [(k, text, "en", f"s{k % 3}", len(text or ""), k) for k, text in enumerate(texts)]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, n_chars long, component long")
    return build
