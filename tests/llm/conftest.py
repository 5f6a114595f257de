import pytest

from avaluo.operators.lookup import create_local_dataframe
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return ``EDGE_CASE_ROWS`` indexed by ``row``, plus columns that clash with output and temp names."""
    extra_columns_ddl = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    rows = [
        (index, *fields, *["kept"] * len(CONFLICTING_COLUMNS))
        for index, fields in enumerate(EDGE_CASE_ROWS)
    ]
    return create_local_dataframe(
        spark, rows, f"row int, doc_id bigint, text string, {extra_columns_ddl}"
    ).coalesce(2)
