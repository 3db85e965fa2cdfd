"""Extract the main text from web pages by labelling their blocks with a conditional random field (CRF)."""

import logging
from dataclasses import asdict
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length, posexplode_outer, xxhash64
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StringType

from newsloom.llm.crf import LinearChainCRF, fit_crf
from newsloom.llm.documents import text_or_empty
from newsloom.llm.page_blocks import extract_blocks
from newsloom.session import ship_package
from newsloom.sources.store import Store, Version

MODEL_NAME = "corpus_models/main_text"
MAX_SEQUENCES = 2_000
SEQUENCE_BLOCKS = 200

_log = logging.getLogger(__name__)
# Every block has one of these two features, so this model keeps all blocks.
KEEP_ALL = LinearChainCRF(
    {"sentence:True": 1.0, "sentence:False": 1.0}, [[0.0, 0.0], [0.0, 0.0]]
)
_SEQUENCES_TYPE = pa.list_(
    pa.struct(
        {"features": pa.list_(pa.list_(pa.string())), "labels": pa.list_(pa.bool_())}
    )
)


def _labelled_sequences(html: str, main_text: str) -> list[tuple[list, list]]:
    """Split a page into bounded-length (features, labels) sequences. Blocks matching a main text line are positive."""
    lines = {" ".join(line.split()) for line in main_text.split("\n")}
    blocks = extract_blocks(html)
    chunks = [
        blocks[start : start + SEQUENCE_BLOCKS]
        for start in range(0, len(blocks), SEQUENCE_BLOCKS)
    ]
    return [
        ([b.features for b in chunk], [b.text in lines for b in chunk])
        for chunk in chunks
    ]


def fit_extractor(
    labelled_pages: DataFrame, max_sequences: int = MAX_SEQUENCES
) -> LinearChainCRF:
    """Train the extractor on pages with ``html`` and the expected ``main_text``, one block per line.

    The executors split the pages into sequences of at most ``SEQUENCE_BLOCKS`` blocks, and the model is fitted on a
    hash-based sample of at most ``max_sequences`` sequences. Nulls are treated as empty strings. If the input has no
    blocks to train on, this logs a warning and returns a model that keeps all visible text.
    """

    @arrow_udf(from_arrow_type(_SEQUENCES_TYPE))
    def to_sequences(pages: pa.Array, main_texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _labelled_sequences(p.as_py(), m.as_py())
                for p, m in zip(pages, main_texts)
            ],
            _SEQUENCES_TYPE,
        )

    ship_package(labelled_pages.sparkSession)
    pages = labelled_pages.select(text_or_empty("html"), text_or_empty("main_text"))
    sequences = pages.select(
        xxhash64(*pages.columns).alias("draw"),
        to_sequences(*pages.columns).alias("sequences"),
    )
    sequences = sequences.select("draw", posexplode_outer("sequences")).where(
        "pos is not null"
    )
    sample = (
        sequences.orderBy(xxhash64("draw", "pos"))
        .limit(max_sequences)
        .select("col.*")
        .toArrow()
    )
    if not len(sample):
        _log.warning(
            "The labelled pages hold no text to learn from; the model will keep all visible text."
        )
        return KEEP_ALL
    return fit_crf(sample["features"].to_pylist(), sample["labels"].to_pylist())


def save_extractor(model: LinearChainCRF, store: Store) -> Version:
    """Publish the model as a new version."""
    return store.publish(MODEL_NAME, facts=asdict(model))


def load_extractor(store: Store, version: int | None = None) -> LinearChainCRF:
    """Load the given model version, or the latest published version by default."""
    return LinearChainCRF(**store.load(MODEL_NAME, version).facts)


def extract_page_text(html: str, model: LinearChainCRF) -> str:
    """Return the blocks of a page that the model classifies as main text, one per line."""
    blocks = extract_blocks(html)
    return "\n".join(
        block.text
        for block in compress(
            blocks, model.decode([block.features for block in blocks])
        )
    )


def extract_main_text(pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Extract the main text from each page's full ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    Rows are processed independently, so null and duplicate ids and URLs pass through. A null page, or one without
    main text, produces an empty string. Empty input returns no rows. Other columns are ignored, regardless of their
    names.
    """

    @arrow_udf(StringType())
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py(), model) for html in htmls),
            pa.string(),
            size=len(htmls),
        )

    ship_package(pages.sparkSession)
    extracted = pages.select(
        "page_id", "url", extract(text_or_empty("html")).alias("text")
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))
