import pytest

from tests.llm.corpus import read_corpus_rows, edge_case_rows


@pytest.fixture(scope="session")
def given(data_root):
    """Return the sample data directory, which contains 1,000 documents and their labels."""
    return str(data_root / "sf0.01")


@pytest.fixture(params=["odd", "empty"])
def rows(request, data_root):
    """Return ``(doc_id, text)`` pairs: edge cases plus 200 regular documents, or an empty list."""
    if request.param == "empty":
        return []
    return edge_case_rows() + [
        (100 + doc_id, text) for doc_id, text in read_corpus_rows(data_root / "sf0.001")
    ]
