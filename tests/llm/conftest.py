import pyarrow.parquet as pq
import pytest

from spindlewatch.llm.vocabulary import Vocabulary
from tests.llm import made_up


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.read()


@pytest.fixture(scope="session")
def sample_documents(medium_data):
    return pq.read_table(f"{medium_data}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_labels(medium_data):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{medium_data}/labels.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return made_up.write_corpus(
        made_up.edge_case_tables(), tmp_path_factory.mktemp("odd_corpus")
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return made_up.write_corpus({}, tmp_path_factory.mktemp("empty_corpus"))
