import os

import pytest

# Rows made up for the tests: nulls, empty, blank and repeated texts, one long
# text, other scripts, and a column whose name the operators use themselves.
TEXTS = [
    None, "", "   ", "one", "the quick brown fox jumps over the lazy dog and runs far away from here",
    "the quick brown fox jumps over the lazy dog and runs far away from here", "É. Été, ça va? Ünder 日本語 テキスト 🙂",
    "word " * 20_000, "a.b. c,\n\n d  e\t<|endoftext|> I'll",
]


@pytest.fixture(scope="session")
def docs(spark):
    rows = [(i, t, 7, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n long, key string")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
