"""Tests for the shared DataFrame helpers and their effect on the session configuration."""

import pytest
from pyspark.sql.functions import explode, lit, raise_error

from planremit.llm.frames import (
    ARROW_BATCH_BYTES,
    SHUFFLE_CLEANUP,
    most_common,
    materialize_and_clean_shuffle,
    use_small_arrow_batches,
)


@pytest.mark.parametrize("limit, kept", [(0, 0), (1, 1), (3, 1), (4, 4), (9, 5)])
def test_most_common_respects_limit_without_splitting_ties(spark, limit, kept):
    counts = [900, 70, 70, 70, 1]
    result_df = most_common(
        spark.range(1).select(explode(lit(counts)).alias("n")), "n", limit
    )
    assert sorted((row.n for row in result_df.collect()), reverse=True) == counts[:kept]


def test_small_arrow_batches_do_not_override_explicit_batch_size(spark):
    session = spark.newSession()
    use_small_arrow_batches(session)
    assert session.conf.get(ARROW_BATCH_BYTES) == "4m"
    session.conf.set(ARROW_BATCH_BYTES, "32m")
    use_small_arrow_batches(session)
    assert session.conf.get(ARROW_BATCH_BYTES) == "32m"


def test_failed_write_restores_shuffle_cleanup_config(spark):
    with pytest.raises(Exception, match="executor lost"):
        materialize_and_clean_shuffle(
            spark.range(1).select(raise_error("executor lost").cast("int").alias("n")),
            "test",
        )
    assert spark.conf.get(SHUFFLE_CLEANUP) == "false"
