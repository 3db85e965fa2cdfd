"""Jobs run from the command line, and what they leave in a store. All texts are made up for the tests."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from newsloom.__main__ import main
from newsloom.llm import main_text, quality, queries
from newsloom.llm.preferences import ChatTemplate
from tests.llm.rows import page, prose
from tests.support import collect_by_key, collect_rows

PLAIN_TEMPLATE = ChatTemplate(opening="", separator=": ", closing="")
ONLY_BOOKS = {"books": 1.0}


@pytest.fixture
def command(spark, store):
    def run(name, data, *options):
        main([name, "--data", str(data), "--output", store.root, *options], [queries])
        return store.load(f"results/{name}").table("rows")

    return run


def write(folder, name, **columns):
    folder.mkdir(exist_ok=True)
    pq.write_table(pa.table(columns), folder / f"{name}.parquet")


def test_published_trees_judge_a_corpus_without_labels(
    command, store, small_dir, tmp_path
):
    trained = collect_by_key(command("quality_verdicts", small_dir), "doc_id")
    command("quality_verdicts", small_dir, "--max-examples", "1")
    shutil.copy(f"{small_dir}/documents.parquet", tmp_path)
    reloaded = command(
        "quality_verdicts", tmp_path, "--store-dir", store.root, "--version", "1"
    )
    assert collect_by_key(reloaded, "doc_id") == trained
    assert len({row["score"] for row in trained.values()}) > 1
    assert store.versions(quality.MODEL_NAME) == [1, 2]


def test_trees_over_other_features_are_refused(store):
    store.publish(quality.MODEL_NAME, facts={"features": quality.FEATURES[1:]})
    with pytest.raises(ValueError, match="other features"):
        quality.load_quality_model(store)


def test_a_published_extractor_reads_pages_without_labels(command, store, tmp_path):
    htmls, texts = zip(*map(page, range(100)))
    write(
        tmp_path / "first",
        "labelled_pages",
        page_id=range(90),
        html=htmls[10:],
        main_text=texts[10:],
    )
    for folder, options in (("first", []), ("later", ["--store-dir", store.root])):
        write(tmp_path / folder, "pages", page_id=range(10), html=htmls[:10])
        found = command("main_texts", tmp_path / folder, *options)
        assert collect_by_key(found, "page_id", "text") == dict(enumerate(texts[:10]))


def test_a_model_that_learnt_nothing_is_not_published(command, store, tmp_path):
    write(tmp_path, "labelled_pages", page_id=[1], html=[""], main_text=[""])
    write(tmp_path, "pages", page_id=[1], html=["<nav>Home</nav><p>The story."])
    assert collect_by_key(command("main_texts", tmp_path), "page_id", "text") == {
        1: "Home\nThe story."
    }
    assert store.versions(main_text.MODEL_NAME) == []


def test_preference_pairs_in_the_callers_template(command, tmp_path):
    for name, reply in (("conversations", "Blue."), ("rejected_conversations", "No.")):
        write(
            tmp_path,
            name,
            conv_id=[1, 1],
            turn=[0, 1],
            role=["user", "assistant"],
            text=["Colour?", reply],
        )
    (pair,) = collect_rows(
        command(
            "preference_pairs", tmp_path, "--template", f"{__name__}:PLAIN_TEMPLATE"
        )
    )
    assert pair["prompt"] == "user: Colour?\n"
    assert (pair["chosen"], pair["rejected"]) == (
        "assistant: Blue.\n",
        "assistant: No.\n",
    )


def test_the_text_without_repeats_is_published(command, store, tmp_path):
    passage = prose("passage", 30)
    write(tmp_path, "documents", doc_id=[1, 2], text=[passage, f"<{passage}>"])
    assert collect_by_key(
        command("repeated_strings", tmp_path), "doc_id", "n_spans"
    ) == {1: 0, 2: 1}
    published = store.load("datasets/without_repeats").table("documents")
    assert collect_by_key(published, "doc_id", "kept") == {
        1: passage.encode(),
        2: b"<>",
    }


def test_a_mix_by_the_callers_weights(command, tmp_path):
    write(
        tmp_path,
        "documents",
        doc_id=[1, 2],
        text=[prose(1, 40), prose(2, 30)],
        source=["books", "web"],
    )
    usage = command("source_mix", tmp_path, "--weights", f"{__name__}:ONLY_BOOKS")
    assert collect_by_key(usage, "doc_id", "taken") == {1: 70, 2: 0}
