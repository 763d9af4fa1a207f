import pytest

from txrisk.llm.shards import SHARD_BYTES_SETTING


@pytest.fixture
def tiny_shards(spark):
    spark.conf.set(SHARD_BYTES_SETTING, "3000")
    yield
    spark.conf.unset(SHARD_BYTES_SETTING)
