from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starloom.jobs.gold import STAR_RELATIONS, publish_gold, read_published_star
from starloom.operators.joins import SAMPLE_FRACTION_CONF
from starloom.plans.star import PublishedStar
from starloom.queries.extracts import get_silver_layer
from starloom.session import build_session
from starloom.sources.warehouse import Warehouse
from tests.odd_feeds import write_feeds
from tests.support import AS_OF, settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """A local Spark session that retries failed tasks, as a cluster would."""
    session = build_session(
        "local[*,2]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The directory that holds the sample extracts at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_dir: Path) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def larger_folder(data_dir: Path) -> str:
    """Extracts with enough customers to evaluate models and estimates."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return str(write_feeds(tmp_path_factory.mktemp("odd")))


@pytest.fixture(scope="session")
def damaged_folder(data_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """The sample with nulls and duplicates if available, or edge-case feeds from another seed."""
    if (data_dir / "odd").is_dir():
        return str(data_dir / "odd")
    return str(write_feeds(tmp_path_factory.mktemp("damaged"), seed=1))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return str(write_feeds(tmp_path_factory.mktemp("empty"), empty=True))


@pytest.fixture(scope="session")
def published(spark: SparkSession, odd_folder: str) -> Warehouse:
    """A warehouse with the star schema built from the edge-case feeds."""
    warehouse = Warehouse.scratch(spark)
    publish_gold(warehouse, get_silver_layer(spark, odd_folder), AS_OF, STAR_RELATIONS)
    return warehouse


@pytest.fixture(scope="session")
def stored_star(published: Warehouse) -> PublishedStar:
    return read_published_star(published)


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Exercise large-data code paths by disabling auto broadcast joins and partition coalescing."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        SAMPLE_FRACTION_CONF: "0.5",
    }
    with settings(spark, overrides):
        yield
