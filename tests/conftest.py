from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from platequant import build_session
from platequant.plans.plates import MAX_PLATE_ROWS_SETTING

# On inputs this small, the JVM's optimising JIT compiler and heap resizing are not worth their overhead.
_FAST_STARTUP_JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-Xms2g",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(_FAST_STARTUP_JVM_OPTIONS),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[8,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """Return a session that simulates large inputs on small data: groups span partitions and plates exceed the row limit."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    session.conf.set(MAX_PLATE_ROWS_SETTING, "60")
    return session


@pytest.fixture
def remote(spark: SparkSession, tmp_path: Path) -> tuple[SparkSession, str]:
    """Return a session and a ViewFs URI for ``tmp_path`` that resolves only with that session's Hadoop configuration."""
    session = spark.newSession()
    cluster = f"c{uuid.uuid4().hex}"
    session.conf.set(f"fs.viewfs.mounttable.{cluster}.link./lab", tmp_path.as_uri())
    return session, f"viewfs://{cluster}/lab"


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder of sample tables with a few hundred plates."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables under sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))
