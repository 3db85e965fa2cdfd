"""Convert raw documents to token shards: filter, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables. All but the last return
the columns of ``documents`` and drop any others. They drop rows with a null ``doc_id`` and deduplicate by id; only
the mixing stage reintroduces duplicate ids, and the last stage writes every copy. Null texts are treated as empty,
long texts are not truncated, and an empty input produces an empty output at every stage.

The mixing stage returns rows in sampling order, and the last stage preserves the storage order of its input.

Usage: ``python corpus_pipeline.py --data <folder> --output <store> [--redact]``.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    input_file_block_start,
    input_file_name,
    monotonically_increasing_id,
)

from newsloom.llm.decontamination import find_overlaps, split_items
from newsloom.llm.documents import (
    DOCUMENT_COLUMNS,
    CorpusTables,
    deduplicate_by_id,
    exclude_documents,
)
from newsloom.llm.mixing import mix_sources, rotating_weights
from newsloom.llm.quality import fit_and_score_quality
from newsloom.llm.secret_scan import redact_secrets
from newsloom.llm.simhash import MAX_DISTANCE, SHINGLE_WORDS, group_near_duplicates
from newsloom.llm.token_files import read_token_files, write_token_files
from newsloom.session import (
    build_session,
    checkpoint,
    make_scratch_path,
    stage_as_parquet,
)
from newsloom.small_tables import create_local_dataframe
from newsloom.sources.store import Outputs, Store


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base quality rules or by the tree model trained on ``labels``."""
    docs = _deduplicate_by_id(docs)
    scored_df = fit_and_score_quality(docs, CorpusTables(spark, sf_dir).read("labels"))
    return exclude_documents(
        docs, checkpoint(scored_df.filter("not kept").select("doc_id"))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each group."""
    docs = _deduplicate_by_id(docs)
    groups_df = group_near_duplicates(docs, SHINGLE_WORDS, MAX_DISTANCE)
    return exclude_documents(
        docs, checkpoint(groups_df.filter("doc_id != component_id").select("doc_id"))
    )


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    docs = _deduplicate_by_id(docs)
    overlaps_df = find_overlaps(
        docs, split_items(CorpusTables(spark, sf_dir).read("benchmark"))
    )
    return exclude_documents(
        docs, checkpoint(overlaps_df.filter("leaked").select("doc_id"))
    )


def mix(
    spark: SparkSession, docs: DataFrame, sf_dir: str, redact: bool = False
) -> DataFrame:
    """Resample sources to their target weights by dropping documents, trimming to sampled blocks or repeating them.

    ``redact`` replaces secrets with placeholders first, before trimming can separate a secret from its keyword.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return mix_sources(
        redact_secrets(docs) if redact else docs, rotating_weights
    ).documents(as_drawn=True)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token shards to ``folder`` (default: a new shared scratch path); return each row's location and checksum."""
    folder = folder or make_scratch_path(spark, "tokens")
    storage_order = (
        input_file_name(),
        input_file_block_start(),
        monotonically_increasing_id(),
    )
    write_token_files(docs, folder, order=storage_order)
    return read_token_files(spark, folder, with_ids=False)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_leaks),
    ("mixing", mix),
    ("token_output", encode),
]

# Tables that each stage reads in addition to its input documents.
_SIDE_TABLES = {"quality": ["labels"], "decontamination": ["benchmark"]}


def _stage_options(name: str, redact: bool) -> dict:
    return {"redact": redact} if name == "mixing" else {}


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    redact: bool = False,
) -> DataFrame:
    """Run all stages on ``documents``, staging intermediate results as Parquet, and write shards to ``output_dir``."""
    docs = CorpusTables(spark, sf_dir).spread("documents")
    *transform_stages, (_, write_stage) = STAGES
    for name, stage in transform_stages:
        docs = stage_as_parquet(
            stage(spark, docs, sf_dir, **_stage_options(name, redact)), name
        )
    return write_stage(spark, docs, sf_dir, output_dir)


def _publish_stage(
    store: Store,
    name: str,
    sf_dir: str,
    docs: DataFrame,
    *side_tables: DataFrame,
    **given,
) -> Outputs:
    """Run a stage and publish a new version. ``side_tables`` are passed so a resumed run detects changes to them."""
    stage = dict(STAGES)[name]
    with store.draft(f"corpus/{name}") as version:
        options = {"folder": version.path("shards")} if stage is encode else given
        version.write(documents=stage(store.spark, docs, sf_dir, **options))
        version.facts.update(
            n_read=docs.count(), n_written=version.table("documents").count()
        )
    return {"dataset": version}


def publish(
    spark: SparkSession, sf_dir: str, store_dir: str, redact: bool = False
) -> DataFrame:
    """Like :func:`run`, but publish each stage to a store and return its folder and input and output row counts.

    Each stage is published as a version of ``corpus/<stage>``; the last has the token files in ``shards``. An
    interrupted run resumes after its last completed stage, but reruns any whose documents, labels or benchmark changed.
    """
    tables = CorpusTables(spark, sf_dir)
    store = Store(spark, store_dir)
    report = []
    docs = tables.spread("documents")
    with store.run("corpus") as pipeline_run:
        for name, _ in STAGES:
            side_tables = map(tables.read, _SIDE_TABLES.get(name, ()))
            action = partial(
                _publish_stage,
                store,
                name,
                sf_dir,
                docs,
                *side_tables,
                **_stage_options(name, redact),
            )
            version = pipeline_run.stage(name, action)["dataset"]
            report.append({"stage": name, **version.facts, "folder": version.folder})
            docs = version.table("documents")
    return create_local_dataframe(
        spark, report, "stage string, n_read bigint, n_written bigint, folder string"
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder of corpus tables")
    parser.add_argument(
        "--output", required=True, help="store that receives every stage"
    )
    parser.add_argument(
        "--redact", action="store_true", help="replace secrets by placeholders"
    )
    given = parser.parse_args()
    publish(build_session(), given.data, given.output, given.redact).show(
        truncate=False
    )
