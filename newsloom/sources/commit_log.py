"""An append-only table with task-level commits, for rows that are expensive to compute.

Spark's built-in writers commit only when the whole job finishes, so an interruption or a lost executor would discard
work already paid for. Here each commit is a single Parquet file that is renamed into place once complete. Commits do
not read or rewrite existing data, and tasks do not wait for each other or for the driver.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsloom import files
from newsloom.sources.store import Store, Version

RUN_COLUMN = "_run"

_ROWS_TABLE = "rows"
# Per-task function that maps one input batch to batches of output rows.
BatchProcessor = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]


def _split_batches(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split the batches every ``chunk_size`` rows, yielding ``(chunk index, batch slice)`` pairs."""
    n_seen = 0
    for batch in batches:
        while batch.num_rows:
            head = batch.slice(0, chunk_size - n_seen % chunk_size)
            yield n_seen // chunk_size, head
            batch = batch.slice(head.num_rows)
            n_seen = n_seen + head.num_rows


@dataclass(frozen=True)
class CommitLog:
    """An append-only table that stores each *run* of a job as a version of ``name``.

    The version is published first and then appended to. Every row is tagged with its run number.
    """

    store: Store
    name: str

    def exists(self) -> bool:
        """Return whether any run has started."""
        return bool(self.store.versions(self.name))

    def read(self, last_run: int | None = None) -> DataFrame:
        """Read the rows committed so far, from all runs or up to and including ``last_run``."""
        last_version = self.store.load(self.name, last_run)
        run_dirs = [
            run_dir
            for number, run_dir in self.store.folders(self.name).items()
            if number <= last_version.number
        ]
        reader = self.store.spark.read.schema(
            StructType.fromJson(last_version.schemas[_ROWS_TABLE])
        )
        return reader.parquet(
            *[files.escape_glob(f"{run_dir}/{_ROWS_TABLE}") for run_dir in run_dirs]
        )

    def begin(self, initial_df: DataFrame) -> Version:
        """Start a run with the rows that need no processing. ``initial_df`` defines the schema and may be empty."""
        with self.store.draft(self.name) as run:
            run.write(
                **{
                    _ROWS_TABLE: initial_df.withColumn(
                        RUN_COLUMN, lit(run.number).cast("bigint")
                    )
                }
            )
        return run

    def append(
        self,
        run: Version,
        df: DataFrame,
        processor_factory: Callable[[], BatchProcessor],
        rows_per_commit: int,
    ) -> None:
        """Process ``df`` in a single job, with each task committing its output every ``rows_per_commit`` input rows.

        Partition contents and row order must be deterministic across attempts, so that a retried task can skip chunks
        it already committed. Executors must be able to access the store through Arrow (a shared mount, HDFS, S3 or GCS).
        """
        (output_dir,) = files.glob(
            self.store.spark, files.escape_glob(run.path(_ROWS_TABLE))
        )
        schema = to_arrow_schema(
            StructType.fromJson(run.schemas[_ROWS_TABLE]).toNullable()
        )
        run_number = run.number

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            (fs, path), process, partition_id = (
                files.resolve_arrow_path(output_dir),
                processor_factory(),
                TaskContext.get().partitionId(),
            )
            for chunk_index, slices in groupby(
                _split_batches(batches, rows_per_commit), itemgetter(0)
            ):
                commit_path = (
                    f"{path}/commit-{partition_id:06d}-{chunk_index:06d}.parquet"
                )
                temp_path = f"{path}/.{uuid.uuid4().hex}"
                if fs.get_file_info(commit_path).is_file:
                    continue
                with pq.ParquetWriter(
                    temp_path, schema, fs, use_dictionary=False
                ) as writer:
                    for result in (
                        result for _, batch in slices for result in process(batch)
                    ):
                        tagged_batch = result.append_column(
                            RUN_COLUMN, pa.repeat(run_number, result.num_rows)
                        )
                        writer.write_batch(
                            tagged_batch.select(schema.names).cast(schema)
                        )
                fs.move(temp_path, commit_path)
                yield pa.record_batch({"file": [commit_path]})

        df.mapInArrow(write_partition, "file string").write.format("noop").mode(
            "append"
        ).save()
