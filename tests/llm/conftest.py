import os
from pathlib import Path

import pytest

from tests.llm.rows import DOCUMENTS_SCHEMA, awkward_documents, table
from tests.support import read_rows


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_texts(small_dir):
    return {row["doc_id"]: row["text"] for row in read_rows(small_dir, "documents")}


@pytest.fixture(scope="session")
def awkward(spark):
    return table(spark, awkward_documents(), DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return table(spark, [], DOCUMENTS_SCHEMA)
