"""Small document tables for the corpus operators."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """Make ``(doc_id, text)`` rows, with any further columns given by DDL."""

    def make(rows, schema="doc_id long, text string"):
        return spark.createDataFrame(rows, schema)

    return make
