import duckdb
import pytest

from shelflink.cli import discover_jobs
from shelflink.plans import sql
from shelflink.schemas import TABLE_SCHEMAS
from tests.support.results import assert_rows_equal


@pytest.mark.parametrize("name", sql.list_job_names())
@pytest.mark.sample_tables
def test_job_matches_reference_sql(spark, data, name):
    result_df = discover_jobs()[name](spark, data.folder)
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data.folder}/{table}.parquet").create_view(table)
        expected = connection.sql(sql.build_statement(name))
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())
