"""Fixtures for the corpus operators."""

import pyarrow.parquet as pq
import pytest

from tillbook.llm.batches import prepare_session
from tillbook.sources.inputs import input_path


@pytest.fixture(scope="session")
def spark(spark):
    """Return a session with AQE partition coalescing disabled to mimic large-data shuffles."""
    session = spark.newSession()
    prepare_session(session)
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Return the sample documents keyed by doc_id, merged with their labels where present."""
    labels, documents = (
        {
            row["doc_id"]: row
            for row in pq.read_table(input_path(sample_dir, table)).to_pylist()
        }
        for table in ("labels", "documents")
    )
    return {doc_id: row | labels.get(doc_id, {}) for doc_id, row in documents.items()}
