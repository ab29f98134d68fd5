from __future__ import annotations

import pytest

from tests.helpers import read_source_rows
from tests.llm.corpus import Document, edge_case_rows


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def corpus(request, data_dir) -> list[Document]:
    """Return the sample documents, the edge-case documents, or an empty corpus."""
    if request.param == "sample":
        return [
            tuple(row.values())
            for row in read_source_rows(f"{data_dir}/sf0.01", "documents")
        ]
    return edge_case_rows() if request.param == "odd" else []
