import pytest

from tallyweir.llm.tables import DOCUMENTS
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_SCHEMA


@pytest.fixture
def docs_of(table):
    """Return a factory that builds a documents DataFrame from texts, with IDs starting at 0."""
    return lambda texts: table("doc_id bigint, text string", list(enumerate(texts)))


@pytest.fixture
def odd_docs(table):
    return table(EDGE_CASE_SCHEMA, EDGE_CASE_ROWS)


@pytest.fixture
def no_docs(table):
    return table(DOCUMENTS, [])


@pytest.fixture(scope="session")
def sample_docs(spark, sample_dir):
    return DOCUMENTS.load(spark, sample_dir)


@pytest.fixture(scope="session")
def sample_texts(sample_docs) -> dict[int, str]:
    return dict(sample_docs.select("doc_id", "text").collect())
