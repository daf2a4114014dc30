"""An exactly-once streaming sink that commits micro-batches to the warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallymart.session import limit_listing_parallelism
from tallymart.sources.warehouse import Transaction, Warehouse


def build_warehouse_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    process_batch: Callable[[Transaction, DataFrame], object],
    repeatable: bool = False,
) -> DataStreamWriter:
    """Build a writer that runs ``process_batch`` in one transaction per micro-batch.

    The caller sets a trigger and starts it. The batch id is committed atomically with the changes.
    On restart Spark replays the last batch, which is skipped if it was already committed.

    If the checkpoint is lost, Spark reprocesses the source from the start. A ``repeatable``
    (idempotent) job then continues; any other fails with ``LostCheckpointError``.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with warehouse.draft() as txn:
            if txn.claim_batch(stream_name, query_id, batch_id, repeatable):
                process_batch(txn, batch_df)
            else:
                # Stateful operators save their state only if the batch is computed.
                batch_df.write.format("noop").mode("append").save()

    limit_listing_parallelism(warehouse.spark)
    checkpoint_path = warehouse.root.resolve(f"_streams/{stream_name}")
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(commit_batch)
    )


def drain(writer: DataStreamWriter) -> None:
    """Process all available data in micro-batches, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
