"""Test corpus plans that have a SQL equivalent against DuckDB."""

import duckdb
import pytest

from tests.comparing import assert_same_rows
from weekledger.llm import plans, sql


@pytest.mark.parametrize(
    "plan, statement, table",
    [
        (plans.embedding_near_dedup, sql.NEAR_DUPLICATE_VECTORS, "embeddings"),
        (plans.ngram_jaccard_join, sql.NEAR_DUPLICATE_GROUPS, "documents"),
    ],
    ids=["vectors", "documents"],
)
def test_plan_matches_equivalent_sql(spark, medium_dir, plan, statement, table):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
        assert_same_rows(plan(spark, medium_dir), conn.sql(statement).to_arrow_table())
