import os

import pytest
from pyspark.sql import Row


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def frame(spark):
    """Build a documents table from (doc_id, text) pairs; it also carries columns that jobs must leave alone."""

    def build(pairs):
        rows = [Row(doc_id=d, text=t, part=7, place=None, length="x", word="w") for d, t in pairs]
        return spark.createDataFrame(rows, "doc_id bigint, text string, part int, place int, length string, word string")

    return build


#: Made-up texts with the odd shapes that every corpus job must survive.
ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "two words", " leading", "trailing \n", "a  b   c", "tab\tand\x0bmore \n x",
    "é ü 漢字 ẞ ﷽ \U0001f600", "x\x1cy \x1cz\xa0w", "<|endoftext|> in text", "it's we'll", "same text", "same text",
    "word " * 3000,
]


@pytest.fixture(scope="session")
def odd_texts():
    return list(enumerate(ODD_TEXTS))
