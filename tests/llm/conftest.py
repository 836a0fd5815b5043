import pytest


@pytest.fixture(autouse=True)
def few_partitions_and_small_batches(configure):
    """Use small Arrow batches so that even small tables exercise batch boundaries."""
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        }
    )
