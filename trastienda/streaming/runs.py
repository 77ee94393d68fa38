"""Helpers for running streaming queries with the `availableNow` trigger."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from trastienda.functions.expressions import literal
from trastienda.sources.scratch import materialize_with_aggregates


def run_available_now(writer: DataStreamWriter, table_path: str) -> None:
    """Process all available data, resuming from the checkpoint of the table at `table_path`."""
    query = (
        writer.option("checkpointLocation", f"{table_path}_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    stream_df: DataFrame, table_path: str, write_batch: Callable[[DataFrame], object]
) -> None:
    """Process all available data in update mode, passing each micro-batch to `write_batch`, which must be idempotent."""
    run_available_now(
        stream_df.writeStream.outputMode("update").foreachBatch(
            lambda df, _: write_batch(df)
        ),
        table_path,
    )


def materialize_with_range_filters(
    batch_df: DataFrame, *columns: str
) -> tuple[DataFrame, dict[str, Column]]:
    """Materialize a micro-batch and return it with a min/max range filter for each of `columns`.

    IDs and dates arrive roughly in order, so pushing these filters down to Parquet skips nearly all of a stored table.
    """
    batch_df, bounds = materialize_with_aggregates(
        batch_df, **{name: F.array(F.min(name), F.max(name)) for name in columns}
    )
    return batch_df, {
        name: F.col(name).between(*map(literal, bounds[name])) for name in columns
    }
