"""Check the corpus queries against their SQL definitions on the sample data."""

import pytest

from tests.llm.support import assert_matches_sql
from tripmart.llm import definitions, queries


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.substring_dedup, definitions.SUBSTRING_DEDUP_SQL),
        (queries.quality_verdicts, definitions.QUALITY_VERDICTS_SQL),
    ],
    ids=["substring_dedup", "quality_verdicts"],
)
def test_query_matches_sql_definition(spark, sample_dir, query, statement):
    assert_matches_sql(query(spark, sample_dir), statement, sample_dir)
