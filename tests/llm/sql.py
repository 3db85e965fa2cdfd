"""Helpers for running a query's reference SQL in DuckDB."""

import duckdb
import pyarrow as pa


def run_sql_on_tables(sql, **tables):
    """Run ``sql`` and return the rows as dicts. Each table is an Arrow table or a SQL string that defines a view."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(
                name, connection.sql(table) if isinstance(table, str) else table
            )
        return pa.table(connection.sql(sql)).to_pylist()


def run_sql_on_documents(sql, documents):
    """Run ``sql`` against an Arrow table of documents and return the rows as dicts."""
    return run_sql_on_tables(sql, documents=documents.select(["doc_id", "text"]))
