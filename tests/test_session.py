import pyarrow as pa
import pytest

from votedelta.session import BATCH_BYTES, ship_package


@pytest.fixture
def no_limit(spark):
    before = spark.conf.get(BATCH_BYTES, None)
    spark.conf.unset(BATCH_BYTES)
    yield
    spark.conf.set(BATCH_BYTES, before or "4m")


def largest_batch(spark):
    def size(batches):
        yield pa.RecordBatch.from_pydict({"bytes": [max(batch.nbytes for batch in batches)]})

    long_texts = spark.range(0, 9000, 1, 1).selectExpr("repeat('x', 2000) as text")
    return long_texts.mapInArrow(size, "bytes long").first().bytes


def test_python_gets_long_texts_in_small_batches(spark, no_limit):
    ship_package(spark)
    assert largest_batch(spark) < 5_000_000


def test_a_limit_that_the_session_has_is_kept(spark, no_limit):
    spark.conf.set(BATCH_BYTES, "1m")
    ship_package(spark)
    assert largest_batch(spark) < 1_100_000
