"""Context managers that temporarily override Spark session settings or inject write failures."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql import SparkSession

from pegflow.operators.skew import ROWS_PER_SALT_SETTING
from pegflow.sources import files

# Exercise large-data code paths on small inputs: salt hot keys and disable automatic broadcast joins.
LARGE_DATA_SETTINGS = {
    ROWS_PER_SALT_SETTING: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def stopped_at(path_pattern: str) -> Iterator[None]:
    """Simulate a node failure just before a path matching ``path_pattern`` is published, and assert the block raises."""
    publish = files.publish

    def publish_or_fail(spark: SparkSession, staging_path: str, path: str) -> None:
        if re.search(path_pattern, path):
            raise RuntimeError("simulated stop")
        publish(spark, staging_path, path)

    with mock.patch.object(files, "publish", publish_or_fail), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield
