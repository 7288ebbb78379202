"""Encode text with the ``tokenizers`` library, using a per-worker word cache.

A byte-level tokenizer pre-tokenizes with a regex that never matches from a visible character across a
space or a single line break, or from a letter across punctuation. Pre-splitting at those points preserves
the token ids, and most of the resulting segments are cache hits. Other tokenizer types receive whole texts.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import cached_property
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starmart.llm.arrays import lengths_to_offsets, to_binary_array
from starmart.llm.hashing import scale_to_range, mix64

# Each cache slot holds a word and its token ids. Both field widths include a length byte.
_CACHE_SLOTS = 1 << 20
_WORD_BYTES, _IDS_BYTES = 16, 16

# Short runs of Latin or Cyrillic letters, which the pre-tokenizer regex never splits.
_PLAIN_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]{1,30}\z"

# Plain words are encoded in batches, delimited by a byte that appears in no BPE merge.
_WORD_BATCH_SIZE = 128
_SEPARATOR = "\0"

# All non-ASCII whitespace starts with one of these UTF-8 lead bytes, so any other byte above 0x20 rules it out.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_NON_WHITESPACE_LEAD = np.array(
    [byte > 0x20 and byte not in _WHITESPACE_LEAD_BYTES for byte in range(256)]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

# Punctuation that ends a word. Other punctuation is excluded because special tokens use it.
_PUNCTUATION = "!\"#$%&'()*+,-.:;=?@"
_IS_PUNCTUATION = np.array([chr(byte) in _PUNCTUATION for byte in range(256)])


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, with ``end_id`` appended.

    ``tokenizer_json`` is the serialised tokenizer. Broadcast an unused encoder so each worker builds its own cache.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self.by_words = _supports_wordwise_encoding(json.loads(tokenizer_json))
        self._definition = tokenizer_json
        self._end_id = end_id
        self._id_type = np.min_scalar_type(
            max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        )

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. Texts must be valid UTF-8."""
        data = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self.by_words:
            is_boundary[
                _find_safe_split_points(np.frombuffer(data, np.uint8), is_boundary)
            ] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pc.dictionary_encode(to_binary_array(data, boundaries))
        encoded = self._look_up(segments.dictionary).take(segments.indices)
        offsets = (
            lengths_to_offsets(pc.binary_length(encoded))[
                np.searchsorted(boundaries, text_offsets)
            ]
            // self._id_type.itemsize
        )
        ids = np.frombuffer(encoded.buffers()[2], self._id_type, offsets[-1])
        return np.insert(ids, offsets[1:], self._end_id), np.diff(offsets) + 1

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_tokenizer(self) -> Tokenizer:
        """The same model without the pre-tokenizer regex, which dominates runtime and is unnecessary for plain words."""
        tokenizer = Tokenizer(self._tokenizer.model)
        tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        return tokenizer

    @cached_property
    def _memo(self) -> _TokenCache:
        return _TokenCache()

    def _look_up(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of each distinct segment as bytes, encoding and caching any cache misses."""
        is_cached, cached_ids = self._memo.get(segments)
        misses = segments.filter(~is_cached)
        texts = misses.cast(pa.string())
        is_word = (
            np.asarray(pc.match_substring_regex(texts, _PLAIN_WORD_PATTERN))
            & self.by_words
        )
        texts = np.asarray(texts)
        encoded = _interleave_by_mask(
            is_word,
            self._encode_words(texts[is_word]),
            self._encode_each(texts[~is_word]),
        )
        self._memo.put(misses, encoded)
        return _interleave_by_mask(is_cached, cached_ids, encoded)

    def _encode_each(self, texts: Sequence[str]) -> pa.Array:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, self._id_type).tobytes() for encoding in encodings],
            pa.binary(),
        )

    def _encode_words(self, words: Sequence[str]) -> pa.Array:
        lines = [
            _SEPARATOR.join(batch) + _SEPARATOR
            for batch in batched(words, _WORD_BATCH_SIZE)
        ]
        encodings = (
            self._word_tokenizer.encode_batch_fast([line])[0].ids for line in lines
        )
        ids = np.fromiter(chain.from_iterable(encodings), self._id_type)
        is_separator = ids == ids[-1:]
        end_offsets = np.flatnonzero(is_separator) - np.arange(len(words))
        return to_binary_array(
            ids[~is_separator], np.append(0, end_offsets) * ids.itemsize
        )


class _TokenCache:
    """Direct-mapped cache of token ids for short segments. Keys are stored in full; a collision evicts the old entry."""

    def __init__(self):
        self._slots = np.zeros(
            _CACHE_SLOTS,
            [("piece", np.uint8, _WORD_BYTES), ("ids", np.uint8, _IDS_BYTES)],
        )

    def get(self, segments: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a cache-hit mask and the token ids of the hits. Segments must be non-empty."""
        is_cached = pc.binary_length(segments).to_numpy() < _WORD_BYTES
        keys = _pad_to_width(segments.filter(is_cached), _WORD_BYTES)
        entries = self._slots.take(self._places(keys))
        is_match = (entries["piece"].view(np.uint64) == keys.view(np.uint64)).all(
            axis=1
        )
        is_cached[np.flatnonzero(is_cached)] = is_match
        ids = entries["ids"][is_match]
        return is_cached, to_binary_array(
            ids[np.arange(_IDS_BYTES) < ids[:, -1:]], lengths_to_offsets(ids[:, -1])
        )

    def put(self, segments: pa.Array, ids: pa.Array) -> None:
        is_cacheable = (pc.binary_length(segments).to_numpy() < _WORD_BYTES) & (
            pc.binary_length(ids).to_numpy() < _IDS_BYTES
        )
        keys = _pad_to_width(segments.filter(is_cacheable), _WORD_BYTES)
        entries = np.hstack([keys, _pad_to_width(ids.filter(is_cacheable), _IDS_BYTES)])
        self._slots.put(self._places(keys), entries.view(self._slots.dtype))

    @staticmethod
    def _places(keys: np.ndarray) -> np.ndarray:
        first, second = keys.view(np.uint64).T
        return scale_to_range(mix64(mix64(first) ^ second), _CACHE_SLOTS)


def _pad_to_width(values: pa.Array, width: int) -> np.ndarray:
    """Zero-pad each value to ``width`` bytes, with its length in the last byte. Values must be shorter than ``width``."""
    lengths = pc.binary_length(values).to_numpy()
    padded = np.zeros((len(values), width), np.uint8)
    padded[np.arange(width) < lengths[:, None]] = np.frombuffer(
        values.buffers()[2], np.uint8, lengths.sum()
    )
    padded[:, -1] = lengths
    return padded


def _interleave_by_mask(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)


def _find_safe_split_points(data: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    punctuation = np.flatnonzero(_IS_PUNCTUATION.take(data))
    line_starts = np.flatnonzero(data[1:-1] == ord("\n")) + 2
    return np.concatenate(
        [
            spaces[
                _IS_NON_WHITESPACE_LEAD[data[spaces + 1]] & ~is_text_start[spaces + 1]
            ],
            punctuation[_IS_LETTER[data[punctuation - 1]]],
            line_starts[
                _IS_PUNCTUATION[data[line_starts - 2]]
                & _IS_NON_WHITESPACE_LEAD[data[line_starts]]
            ],
        ]
    )


def _supports_wordwise_encoding(config: dict) -> bool:
    """Check for a plain byte-level BPE tokenizer, whose ids are unaffected by pre-splitting or the separator."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    [(separator, _)] = ByteLevel(add_prefix_space=False).pre_tokenize_str(_SEPARATOR)
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and "merges" in model
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "ignore_merges",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and [token for token in model["vocab"] if separator in token] == [separator]
        and all(map(_is_safe_added_token, config["added_tokens"]))
    )


def _is_safe_added_token(added: dict) -> bool:
    """Check that an added token cannot be split, occur inside a plain word, or depend on surrounding text."""
    text = added["content"]
    is_context_dependent = any(map(added.get, ("lstrip", "rstrip", "single_word")))
    return not (
        set(text) & set(f" \n{_PUNCTUATION}") or text.isalpha() or is_context_dependent
    )
