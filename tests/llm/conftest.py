"""Spark session fixtures for the corpus operator tests."""

import pytest
from pyspark.sql import SparkSession

from ordersight.llm.counts import MAX_FAN_OUT_SETTING, TEXT_BYTES_PER_TASK_SETTING


@pytest.fixture(scope="session")
def session(spark) -> SparkSession:
    """Use few shuffle partitions to keep small jobs fast, and an odd count to expose partition arithmetic bugs."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", 3)
    return new_session


@pytest.fixture(scope="session")
def small_blocks(spark) -> SparkSession:
    """Create a session in which a few hundred short texts fill a task and counts need multiple fan-out stages."""
    new_session = spark.newSession()
    new_session.conf.set(TEXT_BYTES_PER_TASK_SETTING, 20_000)
    new_session.conf.set(MAX_FAN_OUT_SETTING, 4)
    return new_session
