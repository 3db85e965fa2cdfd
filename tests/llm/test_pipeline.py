"""Integration tests for the corpus pipeline, running each stage on the previous stage's output."""

import shutil
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from newsloom.llm.documents import DOCUMENT_COLUMNS
from newsloom.llm.mixing import mix_sources, rotating_weights
from newsloom.llm.token_files import read_token_files
from newsloom.llm.tokenizing import read_tokenizer_definition
from newsloom.session import stage_as_parquet
from tests.llm.rows import (
    DOCUMENTS_SCHEMA,
    awkward_documents,
    deduplicate_by_id,
    prose,
    table,
)
from tests.support import collect_rows, settings

CLEAN_TEXTS = {100 + n: prose(f"clean {n}", 60 + 9 * n) for n in range(30)}
# Synthetic, deliberately corrupted text.
JUNK_TEXTS = {
    200 + n: prose(f"junk {n}", 60 + 9 * n).replace(" ", "### ") for n in range(12)
}
BENCHMARK_ITEM = prose("item", 30)
CORPUS_TEXTS = (
    CLEAN_TEXTS
    | JUNK_TEXTS
    | {
        300: CLEAN_TEXTS[100],
        301: CLEAN_TEXTS[101].replace(" ", "  "),
        302: f"{prose('host', 80)} {BENCHMARK_ITEM}",
    }
)
DOCUMENT_ROWS = [
    (n, text, "en", f"source {n % 2}", len(text)) for n, text in CORPUS_TEXTS.items()
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labelled_ids = [*list(CLEAN_TEXTS)[::2], *list(JUNK_TEXTS)[::2]]
    pq.write_table(
        pa.table(list(zip(*DOCUMENT_ROWS)), list(DOCUMENT_COLUMNS)),
        path / "documents.parquet",
    )
    labels = pa.table(
        {
            "doc_id": labelled_ids,
            "quality": [int(n in CLEAN_TEXTS) for n in labelled_ids],
        }
    )
    pq.write_table(labels, path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}), path / "benchmark.parquet"
    )
    return str(path)


def run_pipeline_stages(spark, docs, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        docs = stage_as_parquet(stage(spark, docs, data_dir), name)
        assert name == "token_output" or tuple(docs.columns) == DOCUMENT_COLUMNS
        yield collect_rows(docs)


def test_each_stage_outputs_expected_documents(spark, folder):
    outputs = list(
        run_pipeline_stages(
            spark,
            table(spark, DOCUMENT_ROWS + awkward_documents(), DOCUMENTS_SCHEMA),
            folder,
        )
    )
    filtered, deduplicated, decontaminated, mixed, encoded = (
        Counter(row["doc_id"] for row in rows) for rows in outputs
    )
    assert set(filtered.values()) == {1} and None not in filtered
    assert set(filtered) & set(CORPUS_TEXTS) == set(CORPUS_TEXTS) - set(JUNK_TEXTS)
    assert set(filtered - deduplicated) & set(CORPUS_TEXTS) == {300, 301}
    assert set(deduplicated - decontaminated) == {302}
    assert set(mixed) <= set(decontaminated) and max(mixed.values()) >= 3
    assert encoded == mixed


def test_end_to_end_run_writes_shards(spark, folder, tmp_path):
    rows = collect_rows(
        corpus_pipeline.run(spark, folder, str(tmp_path)).orderBy("start")
    )
    assert rows and {row["doc_id"] for row in rows} <= set(CLEAN_TEXTS)
    *starts, total = accumulate((row["n_tokens"] for row in rows), initial=0)
    assert [row["start"] for row in rows] == starts
    assert sum(path.stat().st_size for path in tmp_path.glob("*.bin")) == 2 * total


def test_shards_preserve_sampling_order_and_redact_secrets(spark, folder, tmp_path):
    # The password is a dummy test value.
    docs = table(
        spark,
        [(n, f"{text} password=hunter{n}", *rest) for n, text, *rest in DOCUMENT_ROWS],
        DOCUMENTS_SCHEMA,
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        mixed = stage_as_parquet(
            corpus_pipeline.mix(spark, docs, folder, redact=True), "mixing"
        )
        corpus_pipeline.encode(spark, mixed, folder, str(tmp_path))
    written = collect_rows(read_token_files(spark, str(tmp_path)).orderBy("start"))

    pieces = collect_rows(
        mix_sources(docs, rotating_weights).pieces.orderBy("shard", "slot", "offset")
    )
    ends = {
        (piece["doc_id"], piece["epoch"], piece["first_word"] + piece["n_words"])
        for piece in pieces
    }
    sampled_ids = [
        piece["doc_id"]
        for piece in pieces
        if (piece["doc_id"], piece["epoch"], piece["first_word"]) not in ends
    ]
    assert [row["doc_id"] for row in written] == sampled_ids != sorted(sampled_ids)
    decoded = "".join(
        Tokenizer.from_str(read_tokenizer_definition()).decode_batch(
            [row["ids"] for row in written]
        )
    )
    assert "password=" in decoded and "hunter" not in decoded


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stage_handles_unfiltered_edge_case_rows(
    spark, awkward, folder, name, stage
):
    inputs = deduplicate_by_id(awkward_documents())
    rows = collect_rows(stage(spark, awkward, folder))
    id_counts = Counter(row["doc_id"] for row in rows)
    blank_ids = sorted(
        doc_id for doc_id, text, *_ in inputs.values() if not (text or "").split()
    )
    assert name == "token_output" or tuple(rows[0]) == DOCUMENT_COLUMNS
    if name == "token_output":
        assert id_counts == Counter(
            row[0] for row in awkward_documents() if row[0] is not None
        )
    elif name == "mixing":
        assert id_counts.keys().isdisjoint(blank_ids) and all(
            row["text"] in inputs[row["doc_id"]][1] for row in rows
        )
    else:
        assert set(id_counts.values()) == {1} and all(
            tuple(row.values()) == inputs[row["doc_id"]] for row in rows
        )
        assert sorted(id_counts.keys() & set(blank_ids)) == (
            blank_ids[:1] if name == "near_duplicates" else blank_ids
        )
        assert name == "near_duplicates" or id_counts.keys() == inputs.keys()


def test_resumed_run_recomputes_only_stages_with_changed_input(
    spark, folder, tmp_path, store, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    data_dir = shutil.copytree(folder, tmp_path / "data")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(corpus_pipeline, "mix_sources", interrupt)
        corpus_pipeline.publish(spark, str(data_dir), store.root)
    pq.write_table(
        pa.table({"item_id": [1, 2], "text": [BENCHMARK_ITEM, CLEAN_TEXTS[105]]}),
        data_dir / "benchmark.parquet",
    )

    report = collect_rows(corpus_pipeline.publish(spark, str(data_dir), store.root))
    assert [store.versions(f"corpus/{row['stage']}") for row in report] == [
        [1],
        [1],
        [1, 2],
        [1],
        [1],
    ]
    assert [(row["n_read"], row["n_written"]) for row in report[:3]] == [
        (45, 33),
        (33, 31),
        (31, 29),
    ]
    encoded = collect_rows(read_token_files(spark, f"{report[-1]['folder']}/shards"))
    assert len(encoded) == report[-2]["n_written"] > 0
    assert {row["doc_id"] for row in encoded} <= set(CLEAN_TEXTS) - {105}


def test_handles_empty_input(spark, no_documents, folder):
    assert list(run_pipeline_stages(spark, no_documents, folder)) == [[]] * 5
