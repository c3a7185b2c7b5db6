import duckdb
import pytest
from pyspark.sql import functions as F

from stockwright.llm.frames import prepare_session
from tests.llm.texts import EDGE_CASE_TEXTS

# Names that the operators use for output and intermediate columns.
CLASHING_NAMES = (
    "id words lines windows places blocks found row tokens member bucket family fingerprint kept "
    "component_id Score labels label n_words n_tokens ids length start digest payload count a.b"
).split()


@pytest.fixture
def table(spark):
    """Factory for small multi-partition DataFrames; the schema defaults to (doc_id, text)."""
    prepare_session(spark)

    def create_df(rows, schema="doc_id long, text string"):
        return spark.createDataFrame(list(rows), schema).coalesce(3)

    return create_df


@pytest.fixture
def odd_rows():
    """One row per edge-case text, plus a duplicate row and a row with a null ID."""
    rows = list(enumerate(EDGE_CASE_TEXTS))
    return [*rows, rows[4], (None, EDGE_CASE_TEXTS[4])]


@pytest.fixture
def with_clashes():
    """Return a function that adds wrongly typed columns with conflicting names, half null."""
    extra_columns = {
        name: F.lit(None if index % 2 else "extra").cast("string")
        for index, name in enumerate(CLASHING_NAMES)
    }
    return lambda df: df.withColumns(extra_columns)


@pytest.fixture
def odd_docs(table, odd_rows, with_clashes):
    return with_clashes(table(odd_rows))


@pytest.fixture
def by_sql():
    """Return a function that runs a DuckDB query over DataFrames and fetches the rows."""

    def run_query(statement, **dataframes):
        with duckdb.connect() as connection:
            for name, df in dataframes.items():
                connection.register(name, df.toArrow())
            return connection.sql(statement).fetchall()

    return run_query
