import pytest

from colophon.llm import annuli, batches, paragraphs, pivot_search, simhash, word_cache
from colophon.session import temporary_settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def as_if_crowded(as_if_huge, monkeypatch, spark):
    """Lower every tile, shard, batch and cache size limit so that small inputs exceed them."""
    monkeypatch.setattr(batches, "SLICE_BYTES", 3000)
    monkeypatch.setattr(word_cache, "MAX_CACHE_BYTES", 20_000)
    monkeypatch.setattr(simhash, "TILE_SIDE", 4)
    monkeypatch.setattr(paragraphs, "TILE_SIDE", 3)
    monkeypatch.setattr(paragraphs, "CHARS_PER_PLACE", 600)
    monkeypatch.setattr(pivot_search, "SHARD_ROWS", 20)
    monkeypatch.setattr(pivot_search, "QUERY_BLOCK_ROWS", 10)
    monkeypatch.setattr(annuli, "ANNULUS_ROWS", 4)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        yield


@pytest.fixture(params=["small", "as_if_crowded"])
def any_crowd(request):
    """Run a test on both the default and the large-group code paths."""
    if request.param == "as_if_crowded":
        request.getfixturevalue("as_if_crowded")
