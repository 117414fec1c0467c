from __future__ import annotations

import pytest


@pytest.fixture()
def documents(spark):
    """Make a documents table of (doc_id, text) rows with a clashing extra column."""
    def make(rows):
        return spark.createDataFrame([(i, t, "x") for i, t in rows],
                                     "doc_id long, text string, key string")
    return make
