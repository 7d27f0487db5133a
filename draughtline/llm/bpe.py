"""Byte-level BPE with a fast path for pre-tokens that encode to a single token.

A vocabulary entry doesn't always encode to its own ID, because lower-rank merges may split it differently. Each entry
is therefore tokenized once up front, and only those that round-trip to a single token are looked up directly.
All other pre-tokens are deduplicated within each slice of texts and then merged. The token IDs match those of the
``tokenizers`` library with ``add_special_tokens=False``.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from draughtline.llm.arrays import (
    CharacterTable,
    to_binary_array,
    to_code_points,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Larger slices reuse more merge results, but each slice needs about 30 times its size in memory.
SLICE_BYTES = 2 << 20

_MAX_BATCH_MERGE_LENGTH = 48
_NO_MERGE = np.iinfo(np.int32).max
_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
# English contraction suffixes that the byte-level pre-tokenizer splits off.
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


@dataclass(frozen=True)
class Merges:
    """Merge rules of a byte-level BPE model. With an end-of-word suffix, a pre-token's last byte has a separate ID."""

    definition: str
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    merge_pairs: pd.Index
    merged_ids: np.ndarray

    @staticmethod
    def of(definition: str) -> Merges:
        """Parse a JSON definition as serialized by ``tokenizers``. Raises ``KeyError`` if a byte has no ID."""
        model = json.loads(definition)["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        return Merges(
            definition=definition,
            byte_ids=np.array([vocab[symbol] for symbol in _byte_symbols()], np.int32),
            last_byte_ids=np.array(
                [vocab[symbol + suffix] for symbol in _byte_symbols()], np.int32
            ),
            merge_pairs=pd.Index(
                [vocab[left] << 32 | vocab[right] for left, right in model["merges"]],
                dtype=np.int64,
            ),
            merged_ids=np.array(
                [vocab[left + right] for left, right in model["merges"]], np.int32
            ),
        )

    def merge(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return the token IDs of each pre-token, batching merges across pre-tokens with the same symbol count."""
        data, offsets = flatten_bytes(pre_tokens)
        ids = self.byte_ids[data]
        lengths = np.diff(offsets)
        counts = lengths.copy()
        last_byte_indices = offsets[1:][lengths > 0] - 1
        ids[last_byte_indices] = self.last_byte_ids[data[last_byte_indices]]
        for index in np.flatnonzero(lengths > _MAX_BATCH_MERGE_LENGTH):
            tokens = self._model.tokenize(
                "".join(map(_byte_symbols().__getitem__, pre_tokens[index].as_py()))
            )
            ids[offsets[index] : offsets[index] + len(tokens)] = [
                token.id for token in tokens
            ]
            counts[index] = len(tokens)

        max_width = min(lengths.max(initial=0), _MAX_BATCH_MERGE_LENGTH)
        active, symbols, ranks = np.empty(0, np.int64), *np.empty(
            (2, 0, max_width), np.int32
        )
        for width in range(max_width, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_symbols = ids[offsets[new_indices, None] + np.arange(width)]
            new_ranks = np.full(new_symbols.shape, _NO_MERGE, np.int32)
            new_ranks[:, :-1] = self._ranks(new_symbols[:, :-1], new_symbols[:, 1:])
            active = np.append(active, new_indices)
            symbols = np.vstack([symbols, new_symbols])
            ranks = np.vstack([ranks, new_ranks])

            merge_positions = ranks.argmin(axis=1)
            done = ranks[np.arange(len(merge_positions)), merge_positions] == _NO_MERGE
            ids[offsets[active[done], None] + np.arange(width)] = symbols[done]
            counts[active[done]] = width
            active = active[~done]
            symbols, ranks = self._merge_at(
                symbols[~done], ranks[~done], merge_positions[~done]
            )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts), ids[concat_ranges(offsets[:-1], counts)]
        )

    def _merge_at(
        self, symbols: np.ndarray, ranks: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge one symbol pair per row. ``ranks`` holds the rank of merging each symbol with the next one."""
        num_rows = len(symbols)
        width = symbols.shape[1] - 1
        removed_indices = np.arange(num_rows) * (width + 1) + positions + 1
        symbols = np.delete(symbols.ravel(), removed_indices)
        ranks = np.delete(ranks.ravel(), removed_indices)
        merged_indices = np.arange(num_rows) * width + positions
        symbols[merged_indices], ranks[merged_indices] = (
            self.merged_ids[ranks[merged_indices]],
            _NO_MERGE,
        )
        stale_indices = np.concatenate(
            [merged_indices[positions > 0] - 1, merged_indices[positions < width - 1]]
        )
        ranks[stale_indices] = self._ranks(
            symbols[stale_indices], symbols[stale_indices + 1]
        )
        return symbols.reshape(num_rows, width), ranks.reshape(num_rows, width)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.merge_pairs.get_indexer(
            ((left.astype(np.int64) << 32) | right).ravel()
        )
        return np.where(ranks < 0, _NO_MERGE, ranks).reshape(left.shape)

    @cached_property
    def _model(self):
        return Tokenizer.from_str(self.definition).model


@dataclass(frozen=True)
class BytePairEncoder(Merges):
    """BPE encoder whose lookup tables scale with the vocabulary size. Create one with ``load_encoder``."""

    whole_tokens: pa.Array
    whole_ids: np.ndarray
    added_tokens: re.Pattern[bytes] | None

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pre_tokens, offsets = self._pre_tokens(texts)
        counts = np.ones(len(pre_tokens.dictionary), np.int64)
        needs_merge = pc.invert(pc.is_in(pre_tokens.dictionary, self.whole_tokens))
        counts[np.flatnonzero(needs_merge)] = self.merge(
            pre_tokens.dictionary.filter(needs_merge)
        ).value_lengths()
        return np.diff(
            lengths_to_offsets(counts[pre_tokens.indices.to_numpy()])[offsets]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and their offsets."""
        pre_tokens, offsets = self._pre_tokens(texts)
        encoding_indices = (
            pc.index_in(pre_tokens.dictionary, self.whole_tokens)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        unmatched_indices = np.flatnonzero(encoding_indices < 0)
        encoding_indices[unmatched_indices] = len(self.whole_ids) + np.arange(
            len(unmatched_indices)
        )
        whole_encodings = pa.ListArray.from_arrays(
            np.arange(len(self.whole_ids) + 1), self.whole_ids
        )
        encodings = pa.concat_arrays(
            [whole_encodings, self.merge(pre_tokens.dictionary.take(unmatched_indices))]
        )
        ids = encodings.take(encoding_indices[pre_tokens.indices.to_numpy()])
        return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets].astype(np.int64)

    def _pre_tokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the pre-tokens, which merges never cross, and per-text offsets. An added token is one pre-token."""
        data, offsets = flatten_bytes(texts)
        added_spans = self._added_spans(data, offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[
            [offset for span in added_spans for offset in span]
        ] = True

        is_start = is_boundary.copy()
        is_lead_byte = (data & 0xC0) != 0x80
        is_start[:-1][is_lead_byte] = _mark_run_starts(
            to_code_points(texts)[0], is_boundary[:-1][is_lead_byte]
        )
        for start, stop in (match.span() for match in _CONTRACTION.finditer(data)):
            if is_start[start] and not is_boundary[start + 1 : stop].any():
                is_start[start + 1], is_start[stop] = False, True
        for start, stop in added_spans:
            is_start[start + 1 : stop] = False
        split_offsets = np.flatnonzero(is_start)
        return to_binary_array(
            data, split_offsets
        ).dictionary_encode(), np.searchsorted(split_offsets, offsets)

    def _added_spans(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        if not self.added_tokens:
            return []
        text_spans = zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
        return [
            match.span()
            for start, stop in text_spans
            for match in self.added_tokens.finditer(data, start, stop)
        ]


def load_encoder(path: str | None = None) -> BytePairEncoder:
    """Load a ``tokenizers`` file, by default from ``TOKENIZER_DIR``, and precompute the single-token lookup table.

    Raises ``ValueError`` for anything but plain byte-level BPE. Truncation and padding settings are ignored.
    """
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER),
        encoding="utf-8",
    ) as file:
        return _build_encoder(file.read())


@cache
def _build_encoder(definition: str) -> BytePairEncoder:
    tokenizer = Tokenizer.from_str(definition)
    config = json.loads(tokenizer.to_str())
    if not _is_plain_byte_level(config):
        raise ValueError(
            "only byte-level BPE without normalizer, prefix space, dropout or word marks is supported"
        )
    model = tokenizer.model
    vocab = config["model"]["vocab"]
    symbol_to_byte = {symbol: byte for byte, symbol in enumerate(_byte_symbols())}
    whole_token_ids = {
        bytes(map(symbol_to_byte.get, entry)): token_id
        for entry, token_id in vocab.items()
        if symbol_to_byte.keys() >= set(entry)
        and [token.id for token in model.tokenize(entry)] == [token_id]
    }
    added = {token["content"].encode(): token["id"] for token in config["added_tokens"]}
    whole_token_ids |= added
    return BytePairEncoder(
        **vars(Merges.of(tokenizer.to_str())),
        whole_tokens=pa.array(list(whole_token_ids), pa.binary()),
        whole_ids=np.array(list(whole_token_ids.values()), np.int32),
        added_tokens=(
            re.compile(b"|".join(map(re.escape, sorted(added, key=len, reverse=True))))
            if added
            else None
        ),
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    settings = (
        model["type"],
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex"),
    )
    return settings == ("BPE", "ByteLevel", True) and not any(unsupported_options)


def _mark_run_starts(code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Return a mask of the characters that start a run of letters, digits, whitespace or other characters.

    The last whitespace character before non-whitespace is split from its run. If it is a plain space, it becomes
    the start of the following run.
    """
    char_classes = _classify_characters(code_points)
    is_start = is_boundary.copy()
    is_last_space = (
        (char_classes[:-1] == _SPACE) & (char_classes[1:] != _SPACE) & ~is_boundary[1:]
    )
    is_start[1:] |= (char_classes[1:] != char_classes[:-1]) & ~(
        is_last_space & (code_points[:-1] == ord(" "))
    )
    is_start[:-1] |= is_last_space
    return is_start


def _classify_character(character: str) -> int:
    """Classify a character by probing the pre-tokenizer, whose Unicode version may differ from Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
    return next(
        (
            char_class
            for char_class, example in examples.items()
            if len(split(example + character)) == 1
        ),
        _SPACE,
    )


_classify_characters = CharacterTable(_classify_character, np.int8)


@cache
def _byte_symbols() -> list[str]:
    """Return the byte-to-Unicode table: visible bytes map to themselves, the rest to code points from U+0100 up."""
    fallback_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]
