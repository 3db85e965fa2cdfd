"""Round-trip tests for Elias-Fano encoding and token shards."""

import io
import random
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from tokenizers import Tokenizer, normalizers

from newsloom.llm import queries, tokenizing
from newsloom.llm.elias_fano import EliasFano
from newsloom.llm.token_files import ShardReader, read_token_files, write_token_files
from tests.llm.rows import awkward_documents, documents
from tests.support import assert_rows, collect_rows, settings


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(tokenizing.read_tokenizer_definition())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    "values",
    [
        [0],
        [2**64 - 1],
        [0, 2**64 - 1],
        [7] * 900,
        range(1000),
        [*range(600), 2**40, 2**40],
        [n**3 for n in range(700)],
    ],
)
def test_elias_fano_round_trip_supports_random_access(values):
    values = np.array(values, np.uint64)
    encoded = EliasFano.read(io.BytesIO(EliasFano.encode(values).to_bytes()))
    indices = np.random.default_rng(0).permutation(len(values))
    assert np.array_equal(encoded.take(indices), values[indices])
    with pytest.raises(IndexError):
        encoded.take([len(values)])


def test_elias_fano_size_is_near_optimal_and_rejects_unsorted_input():
    boundaries = np.cumsum(np.random.default_rng(0).integers(1, 2000, 100_000))
    assert (
        8 * len(EliasFano.encode(boundaries).to_bytes()) / len(boundaries)
        < np.log2(1000) + 2.2
    )
    with pytest.raises(ValueError, match="never fall"):
        EliasFano.encode(boundaries[::-1])


@pytest.mark.parametrize("remembered_bytes", [0, 1 << 20])
def test_per_word_encoding_matches_full_text_encoding(
    encode, monkeypatch, remembered_bytes
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", remembered_bytes)
    fragments = [
        *"   \n\tab1.<é\u00a0\u2003\u3000\x85\x1c\U0001f600",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    encoder = tokenizing.TextEncoder(tokenizing.read_tokenizer_definition())
    for n_texts in (1, 2, 1500, 1, 1500):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(n_texts)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
            map(encode, texts)
        )


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_str(tokenizing.read_tokenizer_definition())
    tokenizer.normalizer = normalizers.Replace("a b", "c")
    ids, _ = tokenizing.TextEncoder(tokenizer.to_str()).encode(pa.array(["a b"]))
    assert ids.tolist() == [tokenizer.token_to_id("c")]


def test_round_trips_edge_case_rows(spark, awkward, encode, tmp_path):
    output_dir = tmp_path / "odd [name] 100%"
    write_token_files(awkward, str(output_dir), shard_tokens=500)
    (output_dir / "shard-of-a-lost-attempt.bin").write_bytes(b"stray")
    rows = collect_rows(read_token_files(spark, str(output_dir)).orderBy("start"))
    expected = sorted(
        (doc_id, [*encode(text), 0])
        for doc_id, text, *_ in awkward_documents()
        if doc_id is not None
    )
    assert sorted((row["doc_id"], row["ids"]) for row in rows) == expected
    assert [row["doc_id"] for row in rows] == [doc_id for doc_id, _ in expected]
    assert [row["start"] for row in rows] == [
        0,
        *accumulate(len(row["ids"]) for row in rows[:-1]),
    ]

    index_paths = sorted(output_dir.glob("*.idx"))
    assert len(index_paths) > 2
    stored_tokens = np.concatenate(
        [np.fromfile(path.with_suffix(".bin"), "<u2") for path in index_paths]
    )
    assert stored_tokens.tolist() == [token for row in rows for token in row["ids"]]
    assert (
        ShardReader(str(index_paths[0].with_suffix(""))).read(4, 5).tokens.tolist()
        == rows[4]["ids"]
    )


def test_skewed_key_is_written_by_multiple_tasks(spark, tmp_path):
    docs_df = spark.range(0, 4000, 1, 16).selectExpr(
        "if(id % 2 = 0, 2000, id) as doc_id", "'one' as text"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(docs_df, str(tmp_path))
    assert (
        max(
            len(ShardReader(str(path.with_suffix(""))))
            for path in tmp_path.glob("*.idx")
        )
        < 1000
    )
    rows = collect_rows(read_token_files(spark, str(tmp_path)).orderBy("start"))
    assert [row["doc_id"] for row in rows] == sorted(
        [*range(1, 4000, 2), *[2000] * 2000]
    )
    assert [row["start"] for row in rows] == list(range(0, 8000, 2))


def test_rejects_existing_output_and_truncated_shards(spark, tmp_path):
    docs_df = documents(spark, {1: "some words"})
    write_token_files(docs_df, tmp_path.as_uri())
    with pytest.raises(Py4JJavaError, match="exists"):
        write_token_files(docs_df, str(tmp_path))
    (shard_path,) = tmp_path.glob("*.bin")
    shard_path.write_bytes(shard_path.read_bytes()[:-2])
    with pytest.raises(ValueError, match="shorter"):
        ShardReader(str(shard_path.with_suffix(""))).read(0, 1)


def test_handles_empty_input(spark, no_documents, tmp_path):
    write_token_files(no_documents, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_token_shards_query_matches_reference(spark, small_dir, small_texts, encode):
    expected, start = [], 0
    for doc_id, text in sorted(small_texts.items()):
        ids = np.array([*encode(text), 0], "<u4")
        expected.append(
            {
                "doc_id": doc_id,
                "start": start,
                "n_tokens": len(ids),
                "ids_crc32": zlib.crc32(ids),
            }
        )
        start += len(ids)
    assert_rows(queries.token_shards(spark, small_dir), expected, ["doc_id"])
