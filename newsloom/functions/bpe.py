"""BPE token counting, matching what an embedding model would bill for a text."""

import base64
import os
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column

from newsloom.functions.batches import sliced_udf
from newsloom.functions.text import to_python_strings

# Loads the encoding on an executor, for example ``lambda: tiktoken.get_encoding("cl100k_base")``.
# It is called for every batch, so it should cache its result.
EncodingLoader = Callable[[], tiktoken.Encoding]

# Pre-tokenization regex for the 50,000-token byte-level BPE vocabulary.
BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@cache
def encoding_from_ranks(path: str, pattern: str) -> tiktoken.Encoding:
    """Load an encoding from a tiktoken ranks file, cached per process."""
    with open(path, "rb") as ranks_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks_file)
        }
    return tiktoken.Encoding(
        path, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def byte_bpe_50k() -> tiktoken.Encoding:
    """Load the byte-level BPE encoding from ``TOKENIZER_DIR`` on the executor. No download is needed."""
    return encoding_from_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"),
        BYTE_BPE_PATTERN,
    )


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space that follows a visible ASCII character; return the segments and per-text offsets."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    content = np.frombuffer(data_buffer, np.uint8)[: offsets[-1]]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = (
        (content[1:] == ord(" "))
        & (content[:-1] > ord(" "))
        & (content[:-1] <= ord("~"))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    ), np.searchsorted(boundaries, offsets)


def with_token_count(
    text: Column | str, load_encoding: EncodingLoader = byte_bpe_50k
) -> Column:
    """Return a struct of ``text`` and ``n_tokens``. Special-token strings are encoded as ordinary text.

    The text is returned with its count so that an expensive text expression is not evaluated twice.
    In tiktoken vocabularies a space starts a token and never continues a word. The segments between
    such spaces are highly repetitive, so each distinct segment in a batch is encoded only once.
    """

    def count_tokens(texts: pa.Array) -> pa.Array:
        segments, segment_offsets = _split_before_spaces(texts)
        dict_encoded = segments.dictionary_encode()
        lengths = np.fromiter(
            map(
                len,
                map(
                    load_encoding().encode_ordinary,
                    to_python_strings(dict_encoded.dictionary),
                ),
            ),
            np.int64,
        )
        token_offsets = np.r_[0, lengths[dict_encoded.indices.to_numpy()].cumsum()]
        counts = pa.array(
            np.diff(token_offsets[segment_offsets]), mask=np.asarray(texts.is_null())
        )
        return pa.StructArray.from_arrays([texts, counts], ["text", "n_tokens"])

    return sliced_udf(count_tokens, "text string, n_tokens bigint")(text)
