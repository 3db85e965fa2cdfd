"""Encode text with the ``tokenizers`` library, caching the token ids of each distinct word."""

import functools
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from newsloom.llm.arrays import (
    FlatTexts,
    binary_array,
    find_sorted,
    list_array,
    sizes_to_offsets,
    raw_bytes,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_REMEMBERED_BYTES = 32 << 20
_WORDS_PER_TEXT = 128
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def read_tokenizer_definition(path: str | None = None) -> str:
    """The content of a tokenizer file; by default that of ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def _supports_word_level_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is known to preserve every byte and to split at the space before each word."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            model.token_to_id(byte) is not None
            for byte in pre_tokenizers.ByteLevel.alphabet()
        )
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens
        )
    )


class TextEncoder:
    """Produces the same ids as ``tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A byte-level tokenizer never merges across the space before a word, so texts are split there and each word's ids
    are cached, up to a fixed size in bytes. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self.id_type = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self._cuts_words = _supports_word_level_encoding(tokenizer)
        added_tokens = {
            token_id: token.content.encode()
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self._starts_word = np.arange(256) > ord(" ")
        self._starts_word[
            _WHITESPACE_LEAD_BYTES + [content[0] for content in added_tokens.values()]
        ] = False
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._token_bytes[list(added_tokens)] = list(map(len, added_tokens.values()))

        self._words = pa.array([], pa.binary())
        self._ids = self._ask(self._words)
        self._hashes = np.empty(0, np.uint64)
        self._slots = np.empty(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text within them."""
        if not self._cuts_words:
            ids = self._ask(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        data, offsets = raw_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[self._cuts(data)] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        return spaces[self._starts_word[data[spaces + 1]]]

    def _ask(self, texts: pa.Array) -> pa.ListArray:
        """Tokenize one text per library call, so that its thread pool does not compete with other tasks for cores."""
        encode = functools.partial(
            self._tokenizer.encode_batch_fast, add_special_tokens=False
        )
        ids = [
            np.array(encode([text.as_py()])[0].ids, self.id_type)
            for text in texts.cast(pa.string())
        ]
        return list_array(
            np.concatenate([np.empty(0, self.id_type), *ids]),
            [len(text_ids) for text_ids in ids],
        )

    def _ask_joined(self, words: pa.Array) -> pa.ListArray:
        """Like :meth:`_ask`, but makes fewer calls by concatenating words where the tokenizer would split again."""
        data, offsets = raw_bytes(words)
        can_join = np.isin(offsets, self._cuts(data), kind="table")
        can_join[:-1] &= np.diff(offsets) > 1
        can_join[::_WORDS_PER_TEXT] = False
        ids = self._ask(binary_array(data, offsets[~can_join])).values.to_numpy()
        return list_array(
            ids,
            np.diff(np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)),
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words. Cache hits are found by hash and verified by comparing bytes."""
        flat_words = FlatTexts(words)
        hashes = flat_words.hashes(flat_words.offsets[:-1], flat_words.offsets[1:])
        order = np.argsort(hashes)
        hash_matches, cache_positions = find_sorted(self._hashes, hashes[order])
        slots = self._slots[cache_positions]
        is_hit = pc.equal(
            self._words.take(slots), words.take(order[hash_matches])
        ).to_numpy(zero_copy_only=False)
        hits = order[hash_matches[is_hit]]
        misses = np.delete(order, hash_matches[is_hit])
        new_words = words.take(misses)
        new_ids = self._ask_joined(new_words)
        ids = pa.concat_arrays([self._ids.take(slots[is_hit]), new_ids])

        if (
            sum(
                array.nbytes
                for array in (self._words, self._ids, self._hashes, self._slots)
            )
            < _REMEMBERED_BYTES
        ):
            cache_positions = np.searchsorted(self._hashes, hashes[misses])
            self._slots = np.insert(
                self._slots, cache_positions, len(self._words) + np.arange(len(misses))
            )
            self._hashes = np.insert(self._hashes, cache_positions, hashes[misses])
            self._words, self._ids = pa.concat_arrays(
                [self._words, new_words]
            ), pa.concat_arrays([self._ids, new_ids])
        inverse_order = np.empty(len(words), np.int64)
        inverse_order[np.concatenate((hits, misses))] = np.arange(len(words))
        return ids.take(inverse_order)


@functools.lru_cache(maxsize=1)
def shared_encoder(definition: str) -> TextEncoder:
    """Return one encoder per Python worker, so that its word cache is reused across tasks."""
    return TextEncoder(definition)
