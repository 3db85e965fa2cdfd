"""A stored table that a streaming query updates incrementally."""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from newsloom.sources.keyed_table import KeyedTable

_STATE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True, eq=False)
class LiveTable:
    """Upserts the ``arriving`` stream into ``table``, using ``absorb`` as the ``foreachBatch`` handler.

    The checkpoint is kept in the table's store. On restart, Spark replays the unfinished micro-batch
    with the same batch ID, which the table recognises, so each row is applied exactly once.
    """

    arriving: DataFrame
    table: KeyedTable
    absorb: Callable[[DataFrame, int | None], None]

    @classmethod
    def of_aggregate(cls, aggregate_df: DataFrame, table: KeyedTable) -> "LiveTable":
        """Materialize a streaming aggregation whose grouping columns are the table's keys.

        Each micro-batch holds the new totals for the groups it changed, so the upsert is idempotent.
        Replayed batches are never skipped, because Spark must read them again to rebuild its state.
        """
        return cls(
            aggregate_df,
            table,
            lambda batch_df, _: table.upsert(batch_df, one_per_key=True),
        )

    def _start(self, **trigger_options) -> StreamingQuery:
        """Start the query, defaulting to the RocksDB state store because state can outgrow the executor heap."""
        conf = self.arriving.sparkSession.conf
        checkpoint_path = f"{self.table.store.root}/stream_progress/{self.table.name}"
        writer = self.arriving.writeStream.outputMode("update").option(
            "checkpointLocation", checkpoint_path
        )
        with ExitStack() as stack:
            if conf.get(_STATE_PROVIDER_SETTING, None) is None:
                conf.set(_STATE_PROVIDER_SETTING, _ROCKSDB_PROVIDER)
                stack.callback(conf.unset, _STATE_PROVIDER_SETTING)
            return writer.foreachBatch(self.absorb).trigger(**trigger_options).start()

    def follow(self, every: str = "1 minute") -> StreamingQuery:
        """Start a query that processes new rows at the given trigger interval until it is stopped."""
        return self._start(processingTime=every)

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run and return the updated table."""
        self._start(availableNow=True).awaitTermination()
        if not self.table.exists():
            self.absorb(
                self.arriving.sparkSession.createDataFrame([], self.arriving.schema),
                None,
            )
        return self.table.read()
