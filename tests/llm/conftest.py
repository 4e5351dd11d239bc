import pytest


@pytest.fixture
def rows_of(spark):
    """Builds a small DataFrame from tuples and a DDL schema."""
    return lambda rows, schema: spark.createDataFrame(rows, schema)
