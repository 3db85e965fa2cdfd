"""Helpers for building small test tables and comparing results."""

import math
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameReader

from newsloom.operators.embedding import HashingEncoder, RequestLimits
from newsloom.plans import embed
from newsloom.small_tables import create_local_dataframe
from newsloom.sources.tables import TABLES

NO_PAUSE_LIMITS = RequestLimits(pause_seconds=0)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_VECTOR_TYPE = pa.list_(pa.float64())
_NODE_TYPE = pa.struct(
    {
        "term": pa.string(),
        "threshold": pa.float64(),
        **dict.fromkeys(["below", "above", "missing"], pa.int32()),
        **dict.fromkeys(["gain", "leaf"], pa.float64()),
    }
)
_TEXT_FIELDS = dict.fromkeys(["title", "content", "target"], pa.string())
ARROW_SCHEMAS = {
    "articles": {"doc_id": pa.int64(), **_TEXT_FIELDS, "published_at": _TIMESTAMP_TYPE},
    "hand_labels": {"label_id": pa.int64(), **_TEXT_FIELDS},
    "article_vectors": {
        "doc_id": pa.int64(),
        "attempt": pa.int32(),
        "embedded_at": _TIMESTAMP_TYPE,
        "embedding": pa.string(),
    },
    "class_scores": {
        **dict.fromkeys(["score_id", "doc_id"], pa.int64()),
        **dict.fromkeys(["model_name", "split"], pa.string()),
        "label": pa.int32(),
        "probability": _VECTOR_TYPE,
        "scored_at": _TIMESTAMP_TYPE,
    },
    "feed_pages": {
        **dict.fromkeys(["fetch_id", "crawl_id"], pa.int64()),
        **dict.fromkeys(
            ["page_no", "http_status", "total_pages", "total_posts"], pa.int32()
        ),
        "fetched_at": _TIMESTAMP_TYPE,
        "body": pa.string(),
    },
    "csv_files": {"file_id": pa.int64(), "file_name": pa.string(), "body": pa.string()},
    "stop_words": {"word": pa.string()},
    "lemma_forms": {"form": pa.string(), "lemma": pa.string()},
    "theme_keywords": {"keyword": pa.string(), "theme": pa.string()},
    "model_terms": {"term": pa.string(), "idf": pa.float64()},
    "model_trees": {
        "tree_id": pa.int64(),
        "class_code": pa.int32(),
        "nodes": pa.list_(_NODE_TYPE),
    },
    "cluster_models": {
        "version_id": pa.int64(),
        "model_name": pa.string(),
        **dict.fromkeys(["means", "scales"], _VECTOR_TYPE),
        **dict.fromkeys(["components", "centroids"], pa.list_(_VECTOR_TYPE)),
    },
}


def add_parquet_file(data_dir, table_name, rows):
    """Append a Parquet part file to a table and return its path."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(ARROW_SCHEMAS[table_name])), path
    )
    return path


def write_tables(data_dir, tables):
    """Write all input tables to ``data_dir``; those missing from ``tables`` are written empty."""
    for name in TABLES:
        add_parquet_file(data_dir, name, tables.get(name, []))
    (Path(data_dir) / "sheets").mkdir()
    return str(data_dir)


def make_indexed_df(spark, column_ddl, values):
    """Create a DataFrame with a zero-based ``id`` and one value column, defined by a ``name type`` DDL string."""
    name = column_ddl.split()[0]
    return create_local_dataframe(
        spark,
        ({"id": n, name: value} for n, value in enumerate(values)),
        f"id int, {column_ddl}",
    )


def make_vector_df(spark, vectors):
    """Create a ``doc_id, embedding`` DataFrame with zero-based IDs."""
    rows = (
        {"doc_id": doc_id, "embedding": list(map(float, vector))}
        for doc_id, vector in enumerate(vectors)
    )
    return create_local_dataframe(spark, rows, "doc_id bigint, embedding array<double>")


def make_counting_model(spark, fails_on=None, **overrides):
    """Return an offline model and an accumulator that counts the texts it embeds."""
    n_embedded = spark.sparkContext.accumulator(0)

    def encoder(texts):
        if fails_on and any(fails_on in text for text in texts):
            raise TimeoutError("no answer")
        n_embedded.add(len(texts))
        return HashingEncoder()(texts)

    encoder.width, encoder.name = 64, HashingEncoder().name
    return (
        replace(
            embed.OFFLINE_MODEL, encoder=encoder, requests=NO_PAUSE_LIMITS, **overrides
        ),
        n_embedded,
    )


def track_rows_read(spark, monkeypatch, path_substring):
    """Return an accumulator that counts rows in subsequent Parquet reads whose path contains ``path_substring``."""
    n_rows = spark.sparkContext.accumulator(0)
    original_read = DataFrameReader.parquet

    def count_rows(batches):
        for batch in batches:
            n_rows.add(len(batch))
            yield batch

    def read_and_count(reader, *paths):
        df = original_read(reader, *paths)
        return (
            df.mapInArrow(count_rows, df.schema) if path_substring in paths[0] else df
        )

    monkeypatch.setattr(DataFrameReader, "parquet", read_and_count)
    return n_rows


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_by_key(df, key, value=None):
    """Collect a DataFrame into a dict mapping each unique ``key`` to its row, or to the ``value`` column if given."""
    rows = collect_rows(df)
    result = {row[key]: row if value is None else row[value] for row in rows}
    assert len(result) == len(rows), f"{key} repeats"
    return result


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return pa.table(connection.sql(sql)).to_pylist()


def _is_close(actual, expected, tolerance):
    if isinstance(expected, list):
        same_length = isinstance(actual, list) and len(actual) == len(expected)
        return same_length and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(actual, datetime) and expected is not None:
        return actual.replace(tzinfo=None) == expected.replace(tzinfo=None)
    return actual == expected


def assert_rows(df, expected, key=(), tolerance=1e-9):
    """Assert that the DataFrame contains exactly the expected rows, matched on the ``key`` columns."""

    def index_by_key(rows):
        return {tuple(row[name] for name in key): row for row in rows}

    rows, expected = collect_rows(df), list(expected)
    actual_by_key = index_by_key(rows)
    expected_by_key = index_by_key(expected)
    assert actual_by_key.keys() == expected_by_key.keys()
    assert len(rows) == len(actual_by_key) == len(expected)
    for row_key, row in expected_by_key.items():
        assert list(actual_by_key[row_key]) == list(row)
        mismatched = {
            name
            for name in row
            if not _is_close(actual_by_key[row_key][name], row[name], tolerance)
        }
        assert not mismatched, (
            row_key,
            {name: (actual_by_key[row_key][name], row[name]) for name in mismatched},
        )


def assert_matches_sql(spark, data_dir, query, sql, *key):
    assert_rows(query(spark, data_dir), run_sql(data_dir, sql), key)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config values, restoring them on exit."""
    previous = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
