"""Run streaming queries with exactly-once micro-batch semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from depotkit.sources import Draft, Snapshot, TableStore, Version


@dataclass(frozen=True)
class StreamRun:
    """The table store, micro-batch size and trigger for a streaming query.

    With an `interval`, such as "1 minute", the query runs until stopped. Without one it processes
    all available input and returns.
    """

    store: TableStore
    files_per_batch: int | None = None
    interval: str | None = None

    def standing_tables(self) -> Snapshot:
        """Return a static snapshot of the tables as of stream start."""
        return self.store.current().snapshot()

    def arriving(self, table_name: str) -> Snapshot:
        """Return the static snapshot with one table read as a stream from the input folder."""
        stream_df = (
            self.store.version(0).snapshot().stream(table_name, self.files_per_batch)
        )
        return self.standing_tables().with_tables(**{table_name: stream_df})

    def append(self, name: str, stream_df: DataFrame) -> DataFrame:
        """Append a stateless stream to a Parquet table through Spark's transactional file sink."""
        spark = self.store.spark
        path = f"{self.store.root}/streams/{name}/table"
        self._run(name, stream_df.writeStream.format("parquet").option("path", path))
        return spark.read.schema(stream_df.schema).parquet(path)

    def publish(
        self,
        name: str,
        changes_df: DataFrame,
        apply_batch: Callable[[Draft, DataFrame], None],
    ) -> Version:
        """Process each micro-batch with `apply_batch` and commit it as one store version.

        The batch ID is committed with the output, which makes writes idempotent: a batch that
        Spark replays after a restart is detected and not applied again.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            def write_batch(draft: Draft) -> None:
                draft.batches[name] = batch_id
                apply_batch(draft, batch_df)

            if batch_id > self.store.current().manifest.batches.get(name, -1):
                self.store.publish(write_batch)
            else:
                # Spark only commits the state store if the batch is evaluated.
                batch_df.write.format("noop").mode("append").save()

        self._run(
            name,
            changes_df.writeStream.outputMode("update").foreachBatch(process_batch),
        )
        if name not in self.store.current().manifest.batches:
            empty_df = self.store.spark.createDataFrame([], changes_df.schema)
            return self.store.publish(lambda draft: apply_batch(draft, empty_df))
        return self.store.current()

    def _run(self, name: str, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = f"{self.store.root}/streams/{name}/checkpoint"
        query = (
            writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
