import os

import pytest

# Texts in these tests are made up. Odd rows: nulls, empty and blank texts, rows
# that come twice, and columns whose names an operator also uses.
ODD_COLUMNS = "doc_id long, text string, source string, row long, size string, score double"


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    story = " ".join(f"word{i}" for i in range(60))
    rows = [(1, story), (2, story + " end"), (3, None), (4, ""), (5, " \n\t "), (6, "one two"),
            (6, "one two"), (None, "no id here"), (7, "x" * 50_000), (8, "two one ſK é 😀"),
            (9, "a<|endoftext|>b")]
    return spark.createDataFrame([(i, t, "s" if i != 6 else None, 1, "big", 0.5)
                                  for i, t in rows], ODD_COLUMNS)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
