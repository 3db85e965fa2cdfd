"""Arrival order, batch sizes and restarts do not change what a stream leaves in its table."""

import os
import random
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from newsloom.queries import streams
from newsloom.queries.inputs import Inputs
from newsloom.sources.keyed_table import KeyedTable
from newsloom.streaming import jobs
from tests import awkward_tables
from tests.support import (
    add_parquet_file,
    assert_rows,
    collect_rows,
    settings,
    write_tables,
)

STREAM_CASES = [
    (streams.stream_feed_upsert, "feed_pages", "post_id"),
    (streams.stream_unlabelled_pool, "articles", "doc_id"),
    (streams.stream_embed_cost, "articles", "published_on"),
    (streams.stream_classify, "articles", "doc_id"),
    (streams.stream_cluster_assign, "article_vectors", "doc_id"),
    (streams.stream_daily_accuracy, "class_scores", "model_name split scored_on"),
]


@pytest.mark.parametrize(
    ("query", "source", "key"),
    STREAM_CASES,
    ids=[query.__name__ for query, _, _ in STREAM_CASES],
)
def test_shuffled_instalments_with_stops_give_the_same_table(
    spark, awkward_dir, tmp_path, store, monkeypatch, query, source, key
):
    tables = awkward_tables.build()
    rows = random.Random(0).sample(tables[source], len(tables[source]))
    folder = write_tables(tmp_path / "tables", tables | {source: rows[::3]})
    query(spark, folder, store.root)

    upsert = KeyedTable.upsert

    def stop_before_committing(*_, **__):
        raise ConnectionError("stopped")

    def stop_after_committing(*arguments, **options):
        upsert(*arguments, **options)
        raise ConnectionError("stopped")

    for instalment, stop in [
        (rows[1::3], stop_after_committing),
        (rows[2::3], stop_before_committing),
    ]:
        add_parquet_file(folder, source, instalment)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(KeyedTable, "upsert", stop)
            query(spark, folder, store.root)
        resumed = query(spark, folder, store.root)
    assert_rows(resumed, collect_rows(query(spark, awkward_dir)), key.split())


def test_a_file_with_an_old_date_is_still_absorbed(spark, tmp_path, store):
    articles = [
        {"doc_id": doc_id, "title": "Aviso", "content": "Em breve."}
        for doc_id in (2, 1)
    ]
    folder = write_tables(tmp_path / "tables", {"articles": articles[:1]})
    streams.stream_unlabelled_pool(spark, folder, store.root)
    a_year_ago = time.time() - 365 * 86_400
    os.utime(
        add_parquet_file(folder, "articles", articles[1:]), (a_year_ago, a_year_ago)
    )
    assert collect_rows(streams.stream_unlabelled_pool(spark, folder, store.root)) == [
        articles[1] | {"n_copies": 2}
    ]


def test_a_followed_stream_picks_up_new_files(spark, tmp_path, store):
    (tmp_path / "class_scores.parquet").mkdir()
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        live = jobs.daily_accuracy(
            Inputs(spark, str(tmp_path)).stream("class_scores", files_per_batch=1),
            store,
        )
        assert live.catch_up().isEmpty()
        scores = awkward_tables.build()["class_scores"]
        add_parquet_file(tmp_path, "class_scores", scores[:10])
        add_parquet_file(tmp_path, "class_scores", scores[5:20])
        running = live.follow(every="0 seconds")
        running.processAllAvailable()
        running.stop()
    assert sum(row["n_rows"] for row in collect_rows(live.table.read())) == 20
    assert list(Path(store.root).glob("stream_progress/**/state/**/*.sst"))
