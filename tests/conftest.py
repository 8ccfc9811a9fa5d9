import os
from pathlib import Path

import pytest

from colophon.graph import communities, edges, network
from colophon.operators import citations, pairs, related, skew
from colophon.session import build_session
from tests import invented


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The JVM's optimizing JIT compiler costs more than it saves on thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            # The same plans run on several tables, so cache their generated code.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """A catalog of a few thousand articles with realistic data quality issues."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Small edge-case tables with many nulls, duplicates, ties and extreme values."""
    return invented.write_tables(
        tmp_path_factory.mktemp("odd"), invented.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return invented.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_huge(monkeypatch):
    """Lower every size threshold so that small inputs exercise the skew-handling code paths."""
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 4)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 30)
    monkeypatch.setattr(edges, "MIN_PARTITION_EDGES", 200)
    monkeypatch.setattr(pairs, "TILE_SIDE", 3)
    monkeypatch.setattr(network, "LARGE_TEAM", 3)
    monkeypatch.setattr(communities, "TALLIED_TEAM", 3)
    monkeypatch.setattr(citations, "LONG_BYLINE", 2)
    monkeypatch.setattr(related, "LONG_LIST", 5)
    monkeypatch.setattr(related, "LARGE_SET", 6)


@pytest.fixture(params=["small", "as_if_huge"])
def any_size(request):
    """Run a test on both the default and the skew-handling code paths."""
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")
