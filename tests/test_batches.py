"""Test that text and vector functions process large batches in slices without changing the results."""

import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from newsloom.functions import batches, text
from newsloom.functions.bpe import byte_bpe_50k, with_token_count
from newsloom.functions.vectors import from_matrix
from newsloom.models.clustering import ClusterModel
from newsloom.models.projection import Projection
from newsloom.operators import tfidf
from newsloom.small_tables import create_local_dataframe

PROJECTION = Projection(np.zeros(256), np.full(256, 2.0), np.eye(256)[:2])


@pytest.fixture
def in_process(monkeypatch):
    """Patch ``arrow_udf`` so column functions accept and return Arrow arrays, as they do on a worker."""
    monkeypatch.setattr(F, "arrow_udf", lambda function, _: function)


@pytest.fixture(scope="module")
def matrix():
    return np.random.default_rng(0).normal(size=(5000, 256))


def test_slices_stay_aligned_and_within_byte_limit_unless_single_row(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 100)
    texts = pa.array(["a" * 20, None, "", "b" * 500, *"cdefghijklmnopqrstuvwxyz"])
    slices = list(batches.iter_slices(texts, pa.array(range(len(texts)))))
    assert all(
        len(text_slice) == 1 or text_slice.nbytes + indices.nbytes <= 100
        for text_slice, indices in slices
    )
    assert all(text_slice == texts.take(indices) for text_slice, indices in slices)
    assert pa.concat_arrays([text_slice for text_slice, _ in slices]) == texts


def test_projects_vectors_in_slices(in_process, matrix):
    with patch.object(
        Projection, "points", autospec=True, side_effect=Projection.points
    ) as points_spy:
        assert (
            PROJECTION.apply(from_matrix(matrix)).to_pylist()
            == (matrix[:, :2] / 2).tolist()
        )
    assert (
        max(call.args[1].nbytes for call in points_spy.call_args_list)
        <= batches.SLICE_BYTES
    )


def test_tokenizes_texts_in_slices(in_process):
    texts = pa.array(["Um texto, 12 vezes " * 100, None, ""] * 2000)
    with patch.object(
        pc, "ascii_split_whitespace", side_effect=pc.ascii_split_whitespace
    ) as split_spy:
        assert text.words(texts) == pa.array(
            [["um", "texto", "vezes"] * 100, None, []] * 2000
        )
    assert (
        max(call.args[0].nbytes for call in split_spy.call_args_list)
        <= batches.SLICE_BYTES
    )


def test_token_count_peak_memory_is_below_batch_size(in_process):
    article = "um dia de sol " * 100
    texts = pa.array([article] * 16_000 + [None] * 8000)
    n_tokens = len(byte_bpe_50k().encode_ordinary(article))
    tracemalloc.start()
    try:
        result, (_, peak_bytes) = (
            with_token_count(texts),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert peak_bytes < texts.nbytes
    assert result.field("text") == texts
    assert result.field("n_tokens").to_pylist() == [n_tokens] * 16_000 + [None] * 8000


def test_assigns_clusters_in_slices(in_process, matrix):
    model = ClusterModel(PROJECTION, np.array([[-1.0, 0], [1, 0]]))
    with patch.object(
        Projection, "points", autospec=True, side_effect=Projection.points
    ) as points_spy:
        assert (
            model.nearest(from_matrix(matrix)).field("cluster").to_pylist()
            == (matrix[:, 0] > 0).tolist()
        )
    assert (
        max(call.args[1].nbytes for call in points_spy.call_args_list)
        <= batches.SLICE_BYTES
    )


def test_computes_tfidf_weights_in_slices(spark):
    vocabulary = create_local_dataframe(
        spark,
        [{"term": "um", "idf": 3}, {"term": "sol", "idf": 4}],
        "term string, idf double",
    )
    with patch.object(F, "arrow_udf", side_effect=arrow_udf) as udf_spy:
        tfidf.Vectorizer(vocabulary).with_features(
            create_local_dataframe(spark, [], "id int, normalized string"), "id"
        )
    (weigh_terms,) = (
        call.args[0]
        for call in udf_spy.call_args_list
        if call.args[0].__name__ == "weigh_terms"
    )
    with patch.object(tfidf, "_weigh", side_effect=tfidf._weigh) as weigh_spy:
        features = weigh_terms(pa.array([["um", "dia", "sol"] * 100] * 3000))
    assert (
        features.to_pylist()
        == [[{"term": "um", "weight": 0.6}, {"term": "sol", "weight": 0.8}]] * 3000
    )
    assert (
        max(call.args[0].nbytes for call in weigh_spy.call_args_list)
        <= batches.SLICE_BYTES
    )
