import pytest

from tallymart.runtime import session_settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Use fewer shuffle partitions, since Python task startup would dominate the runtime on these small corpora."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
