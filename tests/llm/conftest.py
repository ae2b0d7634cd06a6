import pytest


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Use just enough shuffle partitions to exercise partition boundaries while keeping the task count low."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
