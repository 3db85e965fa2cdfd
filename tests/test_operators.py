"""Tests for the general-purpose operators: salted joins, ranking, sampling, label encoding and metrics."""

import random
from collections import Counter
from itertools import accumulate
from operator import itemgetter

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, desc, spark_partition_id, when

from newsloom.functions.keys import shuffle_key
from newsloom.operators import metrics, ordering, sampling
from newsloom.operators.joins import salted_join
from newsloom.operators.labels import LabelCodes
from newsloom.queries import corpus, evaluation
from newsloom.small_tables import create_local_dataframe
from tests.support import (
    collect_by_key,
    make_indexed_df,
    collect_rows,
    run_sql,
    settings,
)

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(autouse=True)
def keep_small_partitions_apart(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
    fact_df = spark.range(3000).withColumn("key", key)
    dimension_df = spark.range(0, 3000, 7).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    salted_df = salted_join(fact_df, dimension_df, "key", how, salt_by="id")
    assert collect_by_key(salted_df, "id") == collect_by_key(
        fact_df.join(dimension_df, "key", how), "id"
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    fact_df = spark.range(60_000).withColumn(
        "key", when(col("id") % 2 == 0, 0).otherwise(col("id"))
    )
    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        joined_df = salted_join(
            fact_df, spark.range(60_000).toDF("key"), "key", "inner", salt_by="id"
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 2 * 60_000 / 8


def test_running_totals_carry_across_range_boundaries(spark):
    rng = random.Random(0)
    rows = [
        {"id": n, "group": rng.choice("aab"), "amount": rng.randrange(9)}
        for n in range(2000)
    ]
    ranged_df = ordering.with_range_ids(
        create_local_dataframe(spark, rows, "id int, group string, amount int"),
        ["group", "id"],
    )
    assert (
        ranged_df.filter(col("group") == "a")
        .select(ordering.RANGE_ID_COLUMN)
        .distinct()
        .count()
        > 1
    )
    totals_by_id = collect_by_key(
        ordering.with_running_totals(
            ranged_df,
            ["group"],
            ordering.RANGE_ID_COLUMN,
            ["id"],
            {"sum": col("amount")},
        ),
        "id",
    )
    for group in "ab":
        group_rows = [row for row in rows if row["group"] == group]
        expected = list(accumulate(row["amount"] for row in group_rows))
        assert [totals_by_id[row["id"]]["sum"] for row in group_rows] == expected
        assert {totals_by_id[row["id"]]["sum_total"] for row in group_rows} == {
            expected[-1]
        }


def test_row_numbers_are_contiguous_across_partitions(spark):
    words = [f"{i * 7919 % 5000}é" for i in range(5000)] + [
        "",
        "\N{FULLWIDTH TILDE}",
        "😀",
    ]
    numbered_df, n_rows = ordering.with_row_numbers(
        make_indexed_df(spark, "word string", words), ["word"], "number"
    )
    assert (n_rows, collect_by_key(numbered_df, "number", "word")) == (
        len(words),
        dict(enumerate(sorted(words))),
    )


@pytest.mark.parametrize("n", [3, 1500])
def test_top_n_per_group(spark, n):
    df = spark.range(30_000).withColumn("group", (col("id") > 1).cast("int"))
    top_df = ordering.top_n_per_group(df, ["group"], [desc("id")], n)
    assert collect_by_key(top_df, "id", "place") == {1: 1, 0: 2} | {
        30_000 - rank: rank for rank in range(1, n + 1)
    }


@pytest.mark.parametrize(
    ("n_rows", "n_test"), [(0, 0), (1, 1), (30, 3), (101, 11), (50_001, 5001)]
)
def test_train_test_split_is_exact_and_independent_of_partitioning(
    spark, n_rows, n_test
):
    split_by_id = collect_by_key(
        sampling.train_test_split(spark.range(0, n_rows, 1, 1), "id"), "id", "split"
    )
    assert Counter(split_by_id.values()) == +Counter(test=n_test, train=n_rows - n_test)
    assert (
        collect_by_key(
            sampling.train_test_split(spark.range(n_rows).repartition(7), "id"),
            "id",
            "split",
        )
        == split_by_id
    )


def test_multi_step_exact_sample_selects_first_rows_by_shuffle_key(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_BITS_PER_STEP", 3)
    ids_df = spark.range(5000)
    sampled_df = ids_df.filter(
        sampling.exact_sample_condition(ids_df, "id", lambda _: 1234, seed=5)
    )
    assert collect_by_key(sampled_df, "id") == collect_by_key(
        ids_df.orderBy(shuffle_key("id", 5)).limit(1234), "id"
    )


def test_holdout_rows_are_distributed_across_id_range(spark, sample_dir):
    splits = [
        row["split"]
        for row in collect_rows(
            corpus.train_test_split(spark, sample_dir).orderBy("doc_id")
        )
    ]
    assert 0.3 < splits[: len(splits) // 2].count("test") / splits.count("test") < 0.7


def test_label_codes_round_trip_on_new_data(spark, join_mode):
    def make_labels_df(*targets):
        return make_indexed_df(spark, "target string", targets)

    codes = LabelCodes.fit(
        make_labels_df("Vagas", "Ciências", "Informes", "Eventos", "Vagas", None)
    )
    encoded_df = codes.encode(make_labels_df("Informes", None, "Vagas"), "id")
    assert collect_by_key(encoded_df, "id", "code") == {0: 2, 1: None, 2: 3}
    assert collect_by_key(
        codes.decode(encoded_df.drop("target"), "id"), "id", "target"
    ) == {0: "Informes", 1: None, 2: "Vagas"}
    with pytest.raises(PySparkException, match="Unseen target: 'vagas'"):
        codes.encode(make_labels_df("vagas"), "id").collect()


def test_classification_report_matches_known_f1_scores(spark):
    rows = [
        {"label": label, "prediction": prediction}
        for label, prediction in [(0, 0), (0, 1), (1, 1), (2, 1)]
    ]
    predictions_df = create_local_dataframe(spark, rows, "label int, prediction int")
    report_df = metrics.classification_report(predictions_df, classes=["a", "b", "c"])
    expected = {
        "a": 2 / 3,
        "b": 0.5,
        "c": 0,
        "accuracy": 0.5,
        "macro avg": 0.388889,
        "weighted avg": 0.458333,
    }
    assert collect_by_key(report_df, "name", "f1") == pytest.approx(expected)


def pairwise_auc(positives, negatives):
    outcomes = np.sign(np.subtract.outer(positives, negatives))
    return (outcomes.mean() + 1) / 2 if outcomes.size else None


def test_approx_roc_auc_is_close_to_pairwise_auc(spark, data_dir):
    scores = run_sql(data_dir, evaluation.CLASS_SCORES_SQL)
    get_curve_key = itemgetter("model_name", "split", "class_code")
    rows = collect_rows(evaluation.approx_roc_auc(spark, data_dir))
    assert sorted(map(get_curve_key, rows)) == sorted(set(map(get_curve_key, scores)))
    for row in rows:
        curve_scores = [
            score for score in scores if get_curve_key(score) == get_curve_key(row)
        ]
        positives, negatives = (
            [
                score["score"]
                for score in curve_scores
                if score["is_positive"] == is_positive
            ]
            for is_positive in (True, False)
        )
        assert (row["n_positive"], row["n_negative"]) == (
            len(positives),
            len(negatives),
        )
        assert row["auc"] == pytest.approx(
            pairwise_auc(positives, negatives), abs=0.005
        )
