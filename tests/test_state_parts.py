"""A small running result costs few tasks, and each trigger updates it once."""

import datetime as dt
import os

import pytest

from tarmac.sources.readers import LISTING_TASKS, read_line_files

PARTS = "spark.sql.shuffle.partitions"


@pytest.fixture
def many_parts(spark):
    before = spark.conf.get(PARTS)
    spark.conf.set(PARTS, "24")
    yield "24"
    spark.conf.set(PARTS, before)


def test_streams_look_up_many_files_in_a_task(spark, scratch):
    before = spark.conf.get(LISTING_TASKS)
    try:
        for own, used in (("10000", str(max(32, spark.sparkContext.defaultParallelism))), ("7", "7")):
            spark.conf.set(LISTING_TASKS, own)
            read_line_files(spark, scratch, streaming=True)
            assert spark.conf.get(LISTING_TASKS) == used
    finally:
        spark.conf.set(LISTING_TASKS, before)


@pytest.fixture(params=["RocksDB", "HDFSBacked"])
def kind_of_store(spark, request):
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, f"org.apache.spark.sql.execution.streaming.state.{request.param}StateStoreProvider")
    yield
    spark.conf.set(name, before)
