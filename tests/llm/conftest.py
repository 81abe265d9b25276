import pytest


@pytest.fixture
def odd_documents(spark):
    """Made-up documents: nulls, empty and long texts, repeats, and columns whose names clash with results."""
    prose = "The quick brown fox jumps over the lazy dog near the river bank. "
    texts = [None, "", " \n\t", "one", prose * 30, prose * 30, prose.replace(" ", "\n ") * 30, "x" * 30_000, "🙂 é <|endoftext|>  end ",
             " ".join(f"word{i}" for i in range(5000)), "1234 !!", "Zu und. Die Straße."]
    rows = [(i, t, "en" if i % 2 else None, None if i == 3 else f"s{i % 3}") for i, t in enumerate(texts)]
    rows += [(4, texts[4], "en", "s1"), (None, texts[9], None, None)]
    schema = "doc_id long, text string, lang string, source string, kept string, spans int, row int, size string, mark int, id int"
    return spark.createDataFrame([(*r, "k", 1, 2, "s", 3, 4) for r in rows], schema)


@pytest.fixture
def no_documents(odd_documents):
    return odd_documents.limit(0)
