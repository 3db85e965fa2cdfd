"""Pack documents into as few training sequences as possible, splitting only those that exceed the sequence length.

``packing_plan`` builds a single plan for the whole corpus from the histogram of piece lengths. The pieces are then
ranked by length, and each piece's sequence and offset are computed from its rank.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType

from newsloom.llm.arrays import (
    binary_array,
    list_array,
    sizes_to_offsets,
    segment_ids,
    ranges,
    raw_bytes,
    slice_batches,
)
from newsloom.llm.documents import select_id_and_text
from newsloom.llm.packing_plan import PackingPattern, plan_packing
from newsloom.llm.tokenizing import read_tokenizer_definition, shared_encoder
from newsloom.operators.joins import join_by_id
from newsloom.operators.ordering import with_row_numbers
from newsloom.session import ship_package, stage_as_parquet
from newsloom.small_tables import collect_bounded, create_local_dataframe

SEQUENCE_TOKENS = 1024
END_ID = 2

_ID_TYPE = np.dtype("<u4")
_ENCODE_BYTES = 2 << 20
_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLOTS_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, copies bigint, first_offset bigint"


def tokenize_and_split(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and split into pieces of ``capacity`` tokens; only the first may be shorter.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` in the document, its ``length``, and its token
    ``ids`` as little-endian unsigned 32-bit integers.

    A null or empty text yields one piece containing only the end id. Rows are processed independently, so null and
    duplicate ids are kept: a mix repeats documents intentionally. Empty input yields no pieces. Extra columns are
    ignored, regardless of their names.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    ship_package(docs.sparkSession)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer_definition(tokenizer_path)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _ENCODE_BYTES):
            tokens, offsets = shared_encoder(tokenizer_broadcast.value).encode(
                batch["text"]
            )
            ids = np.insert(tokens.astype(_ID_TYPE), offsets[1:], end_id)
            sizes = np.diff(offsets) + 1
            n_pieces = (sizes - 1) // capacity + 1
            row_indices = segment_ids(n_pieces)
            piece_indices = ranges(np.zeros_like(n_pieces), n_pieces)
            ends = ((sizes - 1) % capacity + 1)[row_indices] + capacity * piece_indices
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": binary_array(
                        ids.view(np.uint8),
                        _ID_TYPE.itemsize * sizes_to_offsets(lengths),
                    ),
                }
            )

    return select_id_and_text(docs).mapInArrow(tokenize_batches, _PIECES_SCHEMA)


def _slots(patterns: Sequence[PackingPattern]) -> list[dict]:
    """Return one slot per pattern and length, with its range of piece ranks and its first sequence and offset."""
    slots, first_sequence, rank = [], 0, 0
    for lengths, n_sequences, _ in patterns:
        offset = 0
        for length, copies in sorted(lengths.items(), reverse=True):
            position = {"first_sequence": first_sequence, "first_offset": offset}
            slots.append(
                {
                    "length": length,
                    "copies": copies,
                    "n_pieces": copies * n_sequences,
                    **position,
                }
            )
            offset += copies * length
        first_sequence += n_sequences
    for slot in sorted(slots, key=lambda slot: slot["length"]):
        slot.update(first_rank=rank, end_rank=rank + slot["n_pieces"])
        rank = slot["end_rank"]
    return slots


def assign_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, seed: int = 42
) -> DataFrame:
    """Add a zero-based ``sequence_id`` and the ``offset`` within it to rows with ``doc_id``, ``piece`` and ``length``.

    The pieces of a sequence are contiguous from offset 0 and total at most ``capacity`` tokens. Pieces of equal length
    are ordered by a seeded hash of their ids, so reruns produce the same sequences; duplicate rows get distinct
    positions. A length that is null or outside 1 to ``capacity`` raises an error, and empty input yields no rows.
    Extra columns are passed through, except that existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    row = struct("*").dropFields("sequence_id", "offset").alias("row")
    length = col("length").cast("bigint")
    sort_key = xxhash64(lit(seed), "doc_id", "piece").alias("draw")
    staged = stage_as_parquet(
        pieces.select(
            row, length, sort_key, monotonically_increasing_id().alias("serial")
        ),
        "pieces",
    )
    valid_length = when(length.between(1, capacity), length)
    counts = collect_bounded(
        staged.groupBy(valid_length).count(), capacity + 1, "lengths"
    )
    histogram = dict(zip(*counts.to_pydict().values()))
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have 1 to {capacity} tokens."
        )

    # Broadcast the plan, which has only a few rows per length. Range partitioning avoids skew from a dominant length.
    slots = broadcast(
        create_local_dataframe(
            pieces.sparkSession,
            _slots(plan_packing(histogram, capacity)),
            _SLOTS_SCHEMA,
        )
    )
    ranked, _ = with_row_numbers(
        staged.drop("row"), ["length", "draw", "serial"], "rank"
    )
    matched = ranked.join(slots, "length").filter(
        "first_rank <= rank and rank < end_rank"
    )
    assignments = matched.selectExpr(
        "serial",
        "first_sequence + (rank - first_rank) div copies as sequence_id",
        "first_offset + (rank - first_rank) % copies * length as offset",
    )
    return join_by_id(staged, assignments, "serial").select(
        "row.*", "sequence_id", "offset"
    )


@arrow_udf(ArrayType(IntegerType()))
def _concat_token_ids(pieces: pa.Array) -> pa.Array:
    data, offsets = raw_bytes(pieces.flatten())
    n_bytes = np.diff(offsets[sizes_to_offsets(pieces.value_lengths().to_numpy())])
    return list_array(
        data.view(_ID_TYPE).astype(np.int32), n_bytes // _ID_TYPE.itemsize
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with unpadded token ``ids`` and ``pieces`` boundaries for attention masking."""
    piece_struct = struct("offset", "length", "doc_id", "piece", "start", "ids")
    grouped = assigned_pieces.repartition("sequence_id").groupBy("sequence_id")
    packed = grouped.agg(sort_array(collect_list(piece_struct)).alias("pieces"))
    boundaries = transform("pieces", lambda piece: piece.dropFields("ids"))
    return packed.select(
        "sequence_id",
        _concat_token_ids("pieces.ids").alias("ids"),
        boundaries.alias("pieces"),
    )
