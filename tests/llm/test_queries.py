from collections import Counter

import duckdb
import pytest

from shelflink.llm import queries, sql
from tests.llm.corpus import rows_of


@pytest.mark.parametrize(
    "query",
    [queries.suffix_array_dedup, queries.minhash_dedup, queries.warc_round_trip],
)
def test_report_matches_reference_sql(spark, sample_corpus, query):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{sample_corpus}/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(sql.get_sql_statement(query.__name__))
        result_df = query(spark, sample_corpus)
        assert result_df.columns == expected.columns
        assert rows_of(result_df) == Counter(expected.fetchall())
