"""Autouse fixtures shared by all corpus tests."""

import re
from collections.abc import Iterator

import pytest
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql import SparkSession

from tallywatch.session import session_settings


@pytest.fixture(autouse=True, scope="module")
def few_partitions(spark: SparkSession) -> Iterator[None]:
    """Reduce the partition count to speed up tests on small datasets."""
    settings = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.leafNodeDefaultParallelism": 3,
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(autouse=True)
def self_contained_tasks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Assert that pickled task code references no tallywatch module outside `tallywatch.llm`.

    The package may not be installed on the executors.
    """
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer: CloudPickleSerializer, obj: object) -> bytes:
        pickled = original_dumps(serializer, obj)
        assert not re.findall(rb"tallywatch\.(?!llm)[\w.]+", pickled)
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
