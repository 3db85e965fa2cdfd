"""Tests for versioned outputs and keyed tables."""

import random
from functools import partial

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from newsloom.models.clustering import ClusterModel
from newsloom.models.projection import Projection
from newsloom.small_tables import create_local_dataframe
from newsloom.sources.keyed_table import KeyedTable
from newsloom.sources.store import NotPublishedError, Store
from tests.support import collect_by_key


def test_loads_highest_version_and_retains_earlier_versions(spark, tmp_path):
    store = Store(spark, str(tmp_path / "odd [name] {a,b}"))
    for version in (9, 10, 2):
        store.publish(
            "numbers", {"rows": spark.range(version)}, {"size": version}, version
        )
    assert store.versions("numbers") == [2, 9, 10]
    assert (
        store.load("numbers").facts,
        store.load("numbers", 2).table("rows").count(),
    ) == ({"size": 10}, 2)
    assert store.publish("numbers").number == 11
    with pytest.raises(ValueError, match="already published"):
        store.publish("numbers", number=9)


def test_uncommitted_version_is_never_loaded(spark, store):
    store.publish("numbers", {"rows": spark.range(1)})
    with pytest.raises(ConnectionError), store.draft("numbers") as draft:
        draft.write(rows=spark.range(2))
        raise ConnectionError("stopped")
    assert store.load("numbers").table("rows").count() == 1
    store.publish("numbers", {"rows": spark.range(3)})
    assert store.load("numbers", 2).table("rows").count() == 3


def test_unknown_name_version_or_table_raises_descriptive_error(store):
    store.publish("known")
    with pytest.raises(NotPublishedError, match="Nothing called 'other'"):
        store.load("other")
    with pytest.raises(NotPublishedError, match="no version 7"):
        store.load("known", 7)
    with pytest.raises(NotPublishedError, match="no table 'rows'"):
        store.load("known").table("rows")


def test_stage_is_skipped_only_when_inputs_and_settings_are_unchanged(spark, store):
    def publish(df, note):
        return {"dataset": store.publish("copy", {"rows": df}, {"note": note})}

    def run_interrupted_job(df, note):
        with pytest.raises(ConnectionError), store.run("job") as run:
            outputs = run.stage("copying", partial(publish, df, note=note))
            raise ConnectionError("stopped")
        return outputs["dataset"].number

    attempts = [
        (spark.range(9), "a"),
        (spark.range(9).repartition(2), "a"),
        (spark.range(1, 10), "a"),
    ]
    attempts += [(spark.range(1, 10), "b"), (spark.range(9), "a")]
    assert [run_interrupted_job(*attempt) for attempt in attempts] == [1, 1, 2, 3, 4]


def test_cluster_model_save_load_round_trip(store):
    sample_normal = np.random.default_rng(0).normal
    model = ClusterModel(
        Projection(
            sample_normal(size=5),
            sample_normal(size=5) ** 2,
            sample_normal(size=(2, 5)),
        ),
        sample_normal(size=(4, 2)),
    )
    model.save(store, "reduced")
    assert ClusterModel.load(store, "reduced").to_record() == model.to_record()


def test_upserts_match_reference_dict_across_compactions(spark, store, join_mode):
    table = KeyedTable(
        store, "table", ["key"], precedence=["rank"], sums=["n"], max_parts=3
    )
    rng, expected = random.Random(0), {}
    for batch_id, batch_size in enumerate([400, 5, 0, 5, 9, 600, 3]):
        ranks = rng.sample(range(batch_id, 7000, 7), batch_size)
        rows = [
            {
                "key": rng.choice([None, *range(300)]),
                "rank": rank,
                "note": f"r{rank}",
                "n": 1,
            }
            for rank in ranks
        ]
        for _ in range(2):
            table.upsert(
                create_local_dataframe(
                    spark, rows, "key int, rank int, note string, n bigint"
                ),
                batch_id,
            )
        for row in rows:
            existing_row = expected.get(row["key"], row | {"n": 0})
            expected[row["key"]] = max(
                existing_row, row, key=lambda record: record["rank"]
            ) | {"n": existing_row["n"] + 1}
        assert collect_by_key(table.read(), "key") == expected
        assert len(store.load("table").facts["parts"]) <= 3


def test_failed_upsert_leaves_table_unchanged(spark, store):
    table = KeyedTable(store, "table", ["id"])
    table.upsert(spark.range(8).withColumn("note", lit("old")))
    snapshot_df = table.read()
    failing_df = spark.range(8).withColumn(
        "note", when(col("id") < 7, "new").otherwise(raise_error("stopped"))
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df, one_per_key=True)
    assert set(collect_by_key(table.read(), "id", "note").values()) == {"old"}
    table.upsert(failing_df.filter(col("id") < 2))
    assert collect_by_key(table.read(), "id", "note") == {
        row_id: "new" if row_id < 2 else "old" for row_id in range(8)
    }
    assert set(collect_by_key(snapshot_df, "id", "note").values()) == {"old"}
