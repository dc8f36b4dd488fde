import pytest

LONG = "word " * 30_000


@pytest.fixture
def odd_documents(spark):
    """Made up for the test: nulls, blanks, repeats, a very long text, and
    columns whose names the operators use themselves."""
    prose = " ".join(f"term{i}" for i in range(80))
    rows = [(1, prose, "a", "x", 0), (2, prose + " end", "a", "x", 0), (2, prose + " end", "a", "x", 0),
            (3, None, None, None, None), (None, prose, None, "x", 1), (4, "", "b", "y", 2),
            (5, " \t\n ", "b", "y", 3), (6, LONG, "c", "z", 4), (7, "two words", "c", "z", 5)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, words string, size long")
