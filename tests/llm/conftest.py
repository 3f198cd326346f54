import os
from pathlib import Path

import pytest

# Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join(
    [str(Path(__file__).parents[2]), *filter(None, [os.environ.get("PYTHONPATH")])])

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, row long, kept string"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a table of documents from (id, text) pairs, with columns whose names operators use themselves."""
    def make(rows):
        return spark.createDataFrame(
            [(i, t, "en", "s", None if t is None else len(t), 7, "x") for i, t in rows], DOCUMENT)
    return make


#: Texts that need care: null, empty, blank, marks, wide letters, one very long word, many lines.
ODD_TEXTS = [None, "", "   ", "\n\n", "one", "Zwei  Wörter", "\x00\x01 é 梦​", "x" * 30_000,
             "a b\n" * 2_000, "</s>[INST] \\ <|end|>", "▁▁ a▁b"]


@pytest.fixture(scope="session")
def odd_documents(documents):
    rows = list(enumerate(ODD_TEXTS)) + [(None, "one two three"), (3, "again"), (5, "Zwei  Wörter"),
                                         (5, "Zwei  Wörter"), (None, None)]
    return documents(rows)
