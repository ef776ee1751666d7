"""Maintain aggregate and derived tables from a stream, applying each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from planremit.sinks.incremental import BatchOrderError, KeyedTable, SummedTable


def run_available_now(
    stream_df: DataFrame,
    job_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process all data that has arrived since the checkpoint in `job_dir`, then stop.

    After a failure, Spark replays the uncommitted batch with the same rows and batch ID.
    """
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{job_dir}/checkpoint")
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def maintain_aggregate_table(
    aggregated_df: DataFrame, job_dir: str, table: KeyedTable
) -> None:
    """Upsert the updated rows of a stateful streaming aggregation into `table`.

    State is never evicted, so use this only with low-cardinality keys, such as company and week.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_id, batch_df):
            # This replayed batch is already stored, but Spark only commits its state if it is executed.
            batch_df.write.format("noop").mode("append").save()

    run_available_now(aggregated_df, job_dir, process_batch, "update")


def maintain_derived_table(
    stream_df: DataFrame,
    job_dir: str,
    totals: SummedTable,
    table: KeyedTable,
    group_keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    *,
    withdraws: bool = True,
) -> None:
    """Maintain `table` as `transform` applied to the running totals; late rows can revise results.

    `transform` must process each `group_keys` group independently. Each batch is added to `totals`
    with a `row_count` of 1 per row. Only affected groups are recomputed, reading just their buckets.
    If new rows can never retract a result, pass `withdraws=False` to skip the search for stale rows.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > totals.next_batch_no():
            raise BatchOrderError(
                f"{job_dir} lacks totals that its checkpoint counts as stored"
            )
        totals.add(batch_id, batch_df.withColumn("row_count", lit(1)))
        affected_keys = totals.written_by(batch_id).select(*group_keys)
        affected_totals = totals.read(
            batch_id + 1, scope=affected_keys if batch_id else None
        )
        if withdraws:
            table.replace(batch_id, affected_keys, transform(affected_totals))
        else:
            table.upsert(batch_id, transform(affected_totals))

    run_available_now(stream_df, job_dir, process_batch)
