"""Versioned storage for named outputs: datasets, models and reports.

Each version is a directory ``<root>/<name>/v<number>-<attempt>`` containing Parquet tables and a manifest.
It becomes visible only once its empty ``_COMMITTED`` marker exists. File creation is atomic on every file
system, so readers see either the previous version or the complete new one. Nothing is overwritten or deleted.
"""

import hashlib
import json
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64
from pyspark.sql.types import StructType

from newsloom import files
from newsloom.session import run_concurrently, make_scratch_path

_MANIFEST_FILE = "manifest.json"
_COMMIT_MARKER = "_COMMITTED"
_COMMITTED_DIR_PATTERN = re.compile(rf"/(v(-?\d+)-[0-9a-f]+)/{_COMMIT_MARKER}$")


class NotPublishedError(LookupError):
    """Raised when the requested output, version or table has not been published."""


@dataclass
class Version:
    """A single version of a named output: its tables plus small JSON metadata values in ``facts``."""

    spark: SparkSession
    name: str
    number: int
    folder: str
    schemas: dict[str, dict] = field(default_factory=dict)
    facts: dict = field(default_factory=dict)

    def path(self, relative_path: str) -> str:
        """Return the full path of a table or file in this version."""
        return f"{self.folder}/{relative_path}"

    def table(self, table_name: str) -> DataFrame:
        """Read a stored table using the schema it was written with."""
        if table_name not in self.schemas:
            raise NotPublishedError(
                f"{self.folder} has no table '{table_name}'; it has {sorted(self.schemas)}."
            )
        schema = StructType.fromJson(self.schemas[table_name])
        return self.spark.read.schema(schema).parquet(
            files.escape_glob(self.path(table_name))
        )

    def write(self, **tables: DataFrame) -> None:
        """Write tables to an uncommitted draft version."""
        run_concurrently(
            self.spark,
            *[
                partial(df.write.parquet, self.path(name))
                for name, df in tables.items()
            ],
        )
        self.schemas.update(
            {name: df.schema.jsonValue() for name, df in tables.items()}
        )


# Versions published by a job, keyed by role, e.g. 'model', 'dataset' and 'report'.
Outputs = dict[str, Version]


class Store:
    """Versioned outputs under a root directory. Concurrent writers to the same name are not supported."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the store at ``root``, or create one in the session's shared scratch directory."""
        self.spark = spark
        self.root = str(root).rstrip("/") if root else make_scratch_path(spark, "store")

    def folders(self, name: str) -> dict[int, str]:
        """Return the directory of each committed version, keyed by version number."""
        markers = files.glob(
            self.spark,
            f"{files.escape_glob(f'{self.root}/{name}')}/v*/{_COMMIT_MARKER}",
        )
        matches = filter(None, map(_COMMITTED_DIR_PATTERN.search, sorted(markers)))
        return {int(match[2]): f"{self.root}/{name}/{match[1]}" for match in matches}

    def names(self, prefix: str) -> list[str]:
        """List the names directly under a prefix such as ``models``."""
        paths = files.glob(
            self.spark, f"{files.escape_glob(f'{self.root}/{prefix}')}/*"
        )
        return sorted(path.rpartition("/")[2] for path in paths)

    def versions(self, name: str) -> list[int]:
        """List the committed version numbers in ascending order."""
        return sorted(self.folders(name))

    def load(self, name: str, number: int | None = None) -> Version:
        """Load a committed version by number, defaulting to the latest."""
        folders = self.folders(name)
        if not folders:
            raise NotPublishedError(
                f"Nothing called '{name}' is published in {self.root}."
            )
        number = max(folders) if number is None else number
        if number not in folders:
            raise NotPublishedError(
                f"'{name}' has no version {number}; it has {sorted(folders)}."
            )
        manifest = json.loads(
            files.read(self.spark, f"{folders[number]}/{_MANIFEST_FILE}")
        )
        return Version(self.spark, name, number, folders[number], **manifest)

    def draft(
        self, name: str, number: int | None = None
    ) -> AbstractContextManager[Version]:
        """Open a draft version that is committed when the ``with`` block exits without an error."""
        existing_versions = self.versions(name)
        if number in existing_versions:
            raise ValueError(f"Version {number} of '{name}' is already published.")
        return self._draft(
            name, max(existing_versions, default=0) + 1 if number is None else number
        )

    def draft_after(self, latest: Version) -> AbstractContextManager[Version]:
        """Like :meth:`draft`, but skip listing versions because the caller already knows the latest one."""
        return self._draft(latest.name, latest.number + 1)

    @contextmanager
    def _draft(self, name: str, number: int) -> Iterator[Version]:
        version = Version(
            self.spark,
            name,
            number,
            f"{self.root}/{name}/v{number:06d}-{uuid.uuid4().hex[:12]}",
        )
        yield version
        manifest = json.dumps({"schemas": version.schemas, "facts": version.facts})
        files.create(self.spark, version.path(_MANIFEST_FILE), manifest.encode())
        files.create(self.spark, version.path(_COMMIT_MARKER))

    def publish(
        self,
        name: str,
        tables: Mapping[str, DataFrame] | None = None,
        facts: Mapping | None = None,
        number: int | None = None,
    ) -> Version:
        """Atomically publish tables and metadata as a new version."""
        with self.draft(name, number) as version:
            version.write(**(tables or {}))
            version.facts.update(facts or {})
        return version

    @contextmanager
    def run(self, job_name: str) -> Iterator["Run"]:
        """Start a run of a multi-stage job, or resume the previous run if it did not complete."""
        with self.draft(f"runs/{job_name}") as run_version:
            yield Run(self, f"runs/{job_name}/stages-{run_version.number}")


def _compute_fingerprint(df: DataFrame) -> tuple:
    """Return the schema, row count and sum of row hashes, all independent of row order and partitioning."""
    columns = [df[i] for i in range(len(df.columns))]
    row_hash = xxhash64(*columns, *map(isnull, columns))
    return (
        df.schema.simpleString(),
        *df.agg(count("*"), F.sum(row_hash.cast("decimal(20)"))).first(),
    )


@dataclass(frozen=True)
class Run:
    """Records a run's completed stages and their argument fingerprints in the store under ``name``."""

    store: Store
    name: str
    _contents: dict[DataFrame, tuple] = field(default_factory=dict, repr=False)

    def _describe(self, argument: object) -> object:
        """Identify DataFrames by content, objects by their ``source_tables``, and other values by ``repr``."""
        if isinstance(argument, DataFrame):
            if argument not in self._contents:
                self._contents[argument] = _compute_fingerprint(argument)
            return self._contents[argument]
        if hasattr(argument, "source_tables"):
            return list(map(self._describe, argument.source_tables))
        return None if isinstance(argument, Store) else argument

    def stage(self, stage: str, action: partial[Outputs]) -> Outputs:
        """Return a stage's outputs, running it unless it already completed with the same inputs and settings."""
        raw_args = dict(enumerate(action.args)) | action.keywords
        described_args = {
            name: self._describe(value) for name, value in raw_args.items()
        }
        fingerprint = hashlib.sha256(repr(described_args).encode()).hexdigest()[:24]
        store = self.store
        record_name = f"{self.name}/{stage}-{fingerprint}"
        if store.versions(record_name):
            published = store.load(record_name).facts
            # Reuse the outputs only if they are still the latest; otherwise readers would get another attempt's.
            if all(
                store.versions(name)[-1] == number
                for name, number in published.values()
            ):
                return {
                    role: store.load(name, number)
                    for role, (name, number) in published.items()
                }
        outputs = action()
        store.publish(
            record_name,
            facts={
                role: [version.name, version.number]
                for role, version in outputs.items()
            },
        )
        return {
            role: store.load(version.name, version.number)
            for role, version in outputs.items()
        }
