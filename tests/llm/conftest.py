import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, row int, blocks string"


@pytest.fixture(scope="session")
def make_documents(spark):
    """Documents from (doc_id, text, lang, source) rows, with two columns whose names the operators use inside."""

    def make(rows):
        full = [(i, text, lang, source, None if text is None else len(text), 7, "own") for i, text, lang, source in rows]
        return spark.createDataFrame(full, DOCUMENT)

    return make


def prose(seed: int, n: int) -> str:
    """Invented words, the same ones for the same seed."""
    import random

    chosen = random.Random(seed)
    return " ".join("".join(chosen.choice("abcdefghij") for _ in range(chosen.randint(2, 7))) for _ in range(n))
