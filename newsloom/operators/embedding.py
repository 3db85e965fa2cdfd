"""Batched text embedding with retries and per-row error isolation."""

import hashlib
import random
import time
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from newsloom.functions.text import to_python_strings
from newsloom.functions.vectors import from_matrix

_ADDED_COLUMNS_SCHEMA = "embedding array<double>, error string"
# HTTP status codes that indicate invalid input rather than a service failure.
_INPUT_ERROR_STATUSES = (400, 413, 422)
_HEALTH_CHECK_TEXTS = ["ok"]
# After this many retries, a request is only resent once a health check shows that the service is available.
_RETRIES_BEFORE_HEALTH_CHECK = 2

EncodeFunction = Callable[[list[str]], Sequence[Sequence[float]]]


class Encoder(Protocol):
    """An embedding model. It is pickled and sent to the executors, so it should open connections lazily.

    Also define a ``name``, such as the model and its version. Vectors stored under a different name are recomputed.
    """

    width: int

    def __call__(self, texts: list[str]) -> Sequence[Sequence[float]]:
        """Return one vector of length ``width`` per text.

        Raise ``ValueError``, or an error whose ``status_code`` is 400, 413 or 422, to reject the input. Any other
        error is treated as transient.
        """


def _get_encoder_name(encoder: EncodeFunction) -> str:
    definition = encoder if hasattr(encoder, "__qualname__") else type(encoder)
    scalar_attrs = sorted(
        item
        for item in getattr(encoder, "__dict__", {}).items()
        if isinstance(item[1], str | int | float)
    )
    return getattr(
        encoder,
        "name",
        f"{definition.__module__}:{definition.__qualname__} {scalar_attrs}",
    )


def encoder_fingerprint(encoder: Encoder) -> str:
    """Hash the encoder's width and ``name``, which defaults to its qualified name and scalar attributes."""
    return hashlib.sha256(
        f"{encoder.width} {_get_encoder_name(encoder)}".encode()
    ).hexdigest()


@dataclass(frozen=True)
class FunctionEncoder:
    """Wraps an embedding function as an encoder. The function must return vectors of length ``width``."""

    encode: EncodeFunction
    width: int

    @property
    def name(self) -> str:
        """The name of the wrapped function."""
        return _get_encoder_name(self.encode)

    def __call__(self, texts: list[str]) -> Sequence[Sequence[float]]:
        return self.encode(texts)


@dataclass(frozen=True)
class RequestLimits:
    """Request size limits and retry policy. The backoff starts at about ``pause_seconds`` and doubles."""

    max_texts: int = 256
    max_tokens: int = 300_000
    attempts: int = 7
    pause_seconds: float = 0.5


@dataclass(frozen=True)
class HashingEncoder:
    """An offline encoder that applies signed feature hashing to a text's words and L2-normalises the result.

    To simulate a hosted model, it can reject any request in which a text contains the ``forbidden`` string.
    """

    width: int = 64
    forbidden: str | None = None

    @property
    def name(self) -> str:
        """The class name. ``forbidden`` is excluded because it does not affect the vectors."""
        return type(self).__qualname__

    def __call__(self, texts: list[str]) -> np.ndarray:
        if self.forbidden and any(self.forbidden in text for text in texts):
            raise ValueError(f"an input holds {self.forbidden}")
        words = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(texts, pa.string())))
        encoded_words = words.values.dictionary_encode()
        hashes = np.fromiter(
            map(
                zlib.crc32, map(str.encode, to_python_strings(encoded_words.dictionary))
            ),
            np.int64,
        )
        hashes = hashes[encoded_words.indices.to_numpy()]
        vectors = np.zeros((len(texts), self.width))
        np.add.at(
            vectors,
            (pc.list_parent_indices(words).to_numpy(), (hashes >> 1) % self.width),
            1 - 2 * (hashes & 1),
        )
        # A fractional offset hashed from the full text distinguishes word orders and prevents zero vectors.
        vectors[:, 0] += [(zlib.crc32(text.encode()) + 0.5) / 2**32 for text in texts]
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _is_transient_error(result: np.ndarray | Exception) -> bool:
    """Return whether the result is a retryable error, meaning any error other than an input error."""
    is_input_error = (
        isinstance(result, ValueError)
        or getattr(result, "status_code", None) in _INPUT_ERROR_STATUSES
    )
    return isinstance(result, Exception) and not is_input_error


@dataclass
class Sender:
    """Per-task client that embeds the ``text`` column, sizing requests by the ``n_tokens`` column.

    A request that is rejected, or that keeps failing while the service is available, is bisected until the failing
    texts are isolated, and each half gets a full retry budget. If a health check fails too, the error is recorded in
    ``fault`` as a service or configuration problem. This acts as a circuit breaker: the request is not bisected, and
    no more texts are sent until a health check succeeds.
    """

    encoder: Encoder
    limits: RequestLimits
    text: str = "text"
    n_tokens: str | None = None
    fault: Exception | None = None

    def __call__(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield one batch per request, with ``embedding`` and ``error`` columns appended."""
        token_counts = (
            batch[self.n_tokens]
            if self.n_tokens
            else pc.binary_length(batch[self.text])
        )
        for request_batch in _split_into_requests(batch, token_counts, self.limits):
            vectors, error_messages = self.encode(
                pc.replace_substring(request_batch[self.text], "\n", " ").to_pylist()
            )
            errors = pa.array(error_messages, pa.string())
            # Taking a null index leaves a failed row with no child values, which Parquet requires for a null list.
            take_indices = pc.if_else(errors.is_null(), np.arange(len(errors)), None)
            yield request_batch.append_column(
                "embedding", from_matrix(vectors).take(take_indices)
            ).append_column("error", errors)

    def _ask(self, texts: list[str]) -> np.ndarray | Exception:
        try:
            vectors = np.asarray(self.encoder(list(texts)), dtype=np.float64)
        except Exception as error:
            return error
        if (
            vectors.shape != (len(texts), self.encoder.width)
            or not np.isfinite(vectors).all()
        ):
            return ValueError(f"expected {self.encoder.width} finite numbers per text")
        self.fault = None
        return vectors

    def _ask_patiently(self, texts: list[str]) -> np.ndarray | Exception:
        """Retry transient errors with exponential backoff. Set ``fault`` if the service stays unavailable."""
        result = self._ask(texts)
        max_retries = self.limits.attempts - 1
        is_healthy = False
        for retry in range(max_retries):
            if not _is_transient_error(result):
                break
            # Only increase the delay if the service may be down or a single text is about to be marked as failed.
            backoff_factor = 1 if is_healthy and len(texts) > 1 else 2**retry
            time.sleep(
                self.limits.pause_seconds * backoff_factor * random.uniform(0.75, 1.25)
            )
            skip_health_check = retry < min(
                _RETRIES_BEFORE_HEALTH_CHECK, max_retries - 1
            )
            is_healthy = is_healthy or not (
                skip_health_check or _is_transient_error(self._ask(_HEALTH_CHECK_TEXTS))
            )
            if skip_health_check or is_healthy:
                result = self._ask(texts)
        if (
            _is_transient_error(result)
            and not is_healthy
            and _is_transient_error(self._ask(_HEALTH_CHECK_TEXTS))
        ):
            self.fault = result
        return result

    def encode(
        self, texts: list[str], is_half: bool = False
    ) -> tuple[np.ndarray, list[str | None]]:
        """Return the vectors and per-text error messages for one request."""
        if self.fault and _is_transient_error(self._ask(_HEALTH_CHECK_TEXTS)):
            self._ask(_HEALTH_CHECK_TEXTS)
        result = self.fault or self._ask_patiently(texts)
        if not isinstance(result, Exception):
            return result, [None] * len(texts)
        needs_health_check = not (self.fault or _is_transient_error(result)) and (
            not is_half or len(texts) == 1
        )
        if needs_health_check and type(
            self._ask_patiently(_HEALTH_CHECK_TEXTS)
        ) is type(result):
            self.fault = result
        if self.fault or len(texts) == 1:
            return np.zeros((len(texts), self.encoder.width)), [
                f"{type(result).__name__}: {result}"
            ] * len(texts)
        midpoint = len(texts) // 2
        vectors, errors = zip(
            *[
                self.encode(half, is_half=True)
                for half in (texts[:midpoint], texts[midpoint:])
            ]
        )
        return np.vstack(vectors), errors[0] + errors[1]


def _split_into_requests(
    batch: pa.RecordBatch, token_counts: pa.Array, limits: RequestLimits
) -> Iterator[pa.RecordBatch]:
    """Split the batch into slices within the request limits. A text over the token limit gets its own slice."""
    start = total_tokens = 0
    for i, token_count in enumerate(token_counts.to_numpy().tolist()):
        if i > start and (
            i - start == limits.max_texts
            or total_tokens + token_count > limits.max_tokens
        ):
            yield batch.slice(start, i - start)
            start, total_tokens = i, 0
        total_tokens += token_count
    if batch.num_rows:
        yield batch.slice(start)


def with_embeddings(
    df: DataFrame,
    text_col: str,
    encoder: Encoder,
    limits: RequestLimits = RequestLimits(),
    n_tokens_col: str | None = None,
) -> DataFrame:
    """Add an ``embedding`` of the non-null ``text_col``. Failed rows get a null embedding and an ``error`` message.

    Newlines are replaced with spaces before encoding. ``n_tokens_col`` holds the token count of each text; if
    omitted, the byte length is used. Each task has one request in flight at a time, so the number of partitions
    limits concurrency. Every action on the result calls the encoder again, so write it out before reusing it.
    """

    def embed_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return chain.from_iterable(
            map(Sender(encoder, limits, text_col, n_tokens_col), batches)
        )

    return df.mapInArrow(
        embed_partition,
        StructType([*df.schema, *StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)]),
    )
