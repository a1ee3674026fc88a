import pytest


@pytest.fixture
def documents(spark):
    """Builds a documents table whose further columns have the names that the operators use themselves."""
    def build(rows):
        rows = [(i, t, s, -1, "x", 0.5) for i, t, s in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, leaks string, score double")
    return build
