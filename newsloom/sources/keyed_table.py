"""A merge-on-read table with one row per key that supports upserts without full rewrites."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lit, struct
from pyspark.sql.types import StructType

from newsloom import files
from newsloom.operators.ordering import max_row_per_key
from newsloom.small_tables import fits_broadcast
from newsloom.sources.store import Store, Version

_COMMIT_COLUMN = "_commit"
_ROWS_TABLE = "rows"


class _Part(NamedTuple):
    """A set of directories, relative to the store root, across which keys are unique."""

    paths: Sequence[str] = ()
    n_bytes: int = 0


def _get_parts(version: Version | None) -> list[_Part]:
    return [_Part(**part) for part in version.facts["parts"]] if version else []


class KeyedTable:
    """A table where each upsert writes a new part and reads deduplicate keys across parts.

    For each key, the row with the highest ``precedence`` is kept, with ties going to the latest commit.
    Columns in ``sums`` are summed instead. Both operations are associative, so parts can be compacted at
    any time. Compaction runs whenever an upsert would exceed ``max_parts``.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        key: Sequence[str],
        precedence: Sequence[Column | str] = (),
        sums: Sequence[str] = (),
        max_parts: int = 16,
    ):
        self.store = store
        self.name = name
        self.key = list(key)
        self.precedence = list(precedence)
        self.sums = list(sums)
        self.max_parts = max_parts
        # Cached so that a long-running stream does not list all versions on every micro-batch.
        self._last_written: Version | None = None

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self.store.versions(self.name))

    def read(self) -> DataFrame:
        """Read a snapshot of the table as of the latest commit. Later commits do not affect the result."""
        latest = self.store.load(self.name)
        return self._settled(latest, _get_parts(latest)).drop(_COMMIT_COLUMN)

    def upsert(
        self, rows: DataFrame, batch_id: int | None = None, *, one_per_key: bool = False
    ) -> None:
        """Upsert ``rows`` atomically.

        A ``batch_id`` less than or equal to the last committed one is treated as a replay and ignored.
        Set ``one_per_key`` if ``rows`` already has unique keys, to skip the deduplication shuffle.
        """
        latest = self._latest()
        if latest and batch_id is not None and batch_id <= latest.facts["batch_id"]:
            return
        if len(_get_parts(latest)) >= self.max_parts:
            latest = self._fold(latest)
        versioned_df = self._stamped(rows, latest)
        self._commit(
            latest,
            [*_get_parts(latest), _Part()],
            versioned_df if one_per_key else self._reduce(versioned_df),
            batch_id,
        )

    def _latest(self) -> Version | None:
        return self._last_written or (
            self.store.load(self.name) if self.exists() else None
        )

    @staticmethod
    def _stamped(rows: DataFrame, latest: Version | None) -> DataFrame:
        return rows.withColumn(
            _COMMIT_COLUMN, lit(latest.number if latest else 0).cast("bigint")
        )

    def _commit(
        self,
        latest: Version | None,
        parts: list[_Part],
        rows: DataFrame,
        batch_id: int | None = None,
    ) -> Version:
        """Publish the version after ``latest``, consisting of ``parts`` with ``rows`` appended to the last part."""
        if batch_id is None:
            batch_id = latest.facts["batch_id"] if latest else -1
        # Invalidate the cache first, since the committed state is unknown after a failure.
        self._last_written = None
        with (
            self.store.draft_after(latest) if latest else self.store.draft(self.name)
        ) as version:
            version.write(**{_ROWS_TABLE: rows})
            path, (*earlier_parts, last_part) = version.path(_ROWS_TABLE), parts
            n_bytes = last_part.n_bytes + files.usage(self.store.spark, path).n_bytes
            updated_part = _Part(
                [*last_part.paths, path.removeprefix(self.store.root)], n_bytes
            )
            version.facts.update(
                batch_id=batch_id,
                parts=[part._asdict() for part in [*earlier_parts, updated_part]],
            )
        self._last_written = version
        return version

    def _reduce(self, rows: DataFrame) -> DataFrame:
        return max_row_per_key(
            rows, self.key, [*self.precedence, _COMMIT_COLUMN], self.sums
        )

    def _scan(self, version: Version, parts: list[_Part]) -> DataFrame:
        paths = [
            files.escape_glob(self.store.root + path)
            for part in parts
            for path in part.paths
        ]
        return self.store.spark.read.schema(
            StructType.fromJson(version.schemas[_ROWS_TABLE])
        ).parquet(*paths)

    def _settled(self, version: Version, parts: list[_Part]) -> DataFrame:
        """Merge ``parts`` into one row per key.

        If the keys in the newer parts can be broadcast, unchanged rows in the oldest part are not shuffled.
        """
        base_df = self._scan(version, parts[:1])
        if len(parts) == 1:
            return base_df
        updates_df = self._scan(version, parts[1:])
        if not fits_broadcast(updates_df.select(*self.key)):
            return self._reduce(base_df.unionByName(updates_df))
        join_key = struct(*self.key).alias("_key")
        keyed_base_df = base_df.select("*", join_key)
        updated_keys_df = broadcast(updates_df.select(join_key))
        to_merge_df = (
            keyed_base_df.join(updated_keys_df, "_key", "left_semi")
            .drop("_key")
            .unionByName(updates_df)
        )
        return (
            keyed_base_df.join(updated_keys_df, "_key", "left_anti")
            .drop("_key")
            .unionByName(self._reduce(to_merge_df))
        )

    def _fold(self, latest: Version) -> Version:
        """Compact the newest parts.

        To limit write amplification, leading parts that are larger than all later parts combined are not rewritten.
        """
        parts = _get_parts(latest)
        sizes = [part.n_bytes for part in parts]
        n_retained = next(
            (i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])),
            len(parts) - 2,
        )
        return self._commit(
            latest,
            [*parts[:n_retained], _Part()],
            self._settled(latest, parts[n_retained:]),
        )
