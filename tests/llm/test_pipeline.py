"""Test that each pipeline stage handles empty input tables."""

import pytest
from tests.llm.corpus import write_data_dir, prose
from tillbook.llm import queries
from tillbook.llm.token_counts import count_tokens

BENCHMARK_ITEM = {"item_id": 1, "text": prose("item", 40)}


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_rules,
        queries.benchmark_contamination,
        queries.toxicity_scores,
        queries.simhash_groups,
        queries.license_scan,
        queries.packed_sequences,
        queries.document_languages,
        queries.token_counts,
        queries.repeated_passages,
        queries.quality_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_data_dir(tmp_path)).collect() == []
