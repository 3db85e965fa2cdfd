"""Tests that the Bloom filter has no false negatives and a low false positive rate."""

import pytest
from pyspark.sql.functions import col, count_if

from newsloom.llm.bloom import bloom_prefilter
from tests.llm.rows import table


@pytest.mark.parametrize(
    ("max_bytes", "most_passing"), [(1 << 20, 0.01), (3 << 10, 0.2)]
)
def test_no_false_negatives_and_few_false_positives(spark, max_bytes, most_passing):
    df = spark.range(-50_000, 50_000)
    keys_df = spark.range(-50_000, 50_000, 20)
    filtered_df = bloom_prefilter(df, keys_df, "id", max_bytes=max_bytes)
    n_true_positives, n_false_positives = filtered_df.agg(
        count_if(col("id") % 20 == 0), count_if(col("id") % 20 != 0)
    ).first()
    assert n_true_positives == 5000
    assert n_false_positives < most_passing * 95_000


def test_skips_filter_when_key_count_exceeds_capacity(spark):
    df = spark.range(10)
    assert bloom_prefilter(df, spark.range(100, 5000), "id", max_bytes=1024) is df


def test_handles_nulls_duplicates_mixed_integer_types_and_column_name_collisions(spark):
    df = table(
        spark,
        [(None, 1, "a"), (7, 2, "b"), (7, 2, "b"), (8, 3, "c")],
        "k bigint, _page int, _words string",
    )
    filtered_df = bloom_prefilter(df, table(spark, [(None,), (7,), (7,)], "k int"), "k")
    assert filtered_df.columns == df.columns
    assert sorted(row["_words"] for row in filtered_df.collect()) == ["a", "b", "b"]


def test_empty_key_set_keeps_only_exempt_rows(spark):
    df = spark.range(100)
    assert bloom_prefilter(df, df.filter("false"), "id").isEmpty()
    exempt_df = bloom_prefilter(df, df.filter("false"), "id", unless=col("id") < 3)
    assert sorted(row.id for row in exempt_df.collect()) == [0, 1, 2]
