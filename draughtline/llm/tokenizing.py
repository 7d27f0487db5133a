"""Encode text as token ids using any Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from draughtline.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets
from draughtline.llm.bpe import Merges

_REMEMBERED_BYTES = 48 << 20
# ``tokenizers`` has a high memory overhead per word in each call, so keep batches small.
_WORDS_PER_BATCH = 256
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})
# Letters that are unchanged by Unicode normalization, and common trailing punctuation marks.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿŒœА-я"
_MARKS = ".,;:!?"
_PROBE_TEXT = " It's  a\tprobe,\n\nof 12 wörds \r\n"


@dataclass
class TextEncoder:
    """Tokenizer wrapper with special-token insertion, truncation and padding disabled.

    If the tokenizer discards whitespace, a text's encoding is the concatenation of its words' encodings. With
    ``by_words``, each distinct word is then encoded once and cached, which gives the same ids many times faster. If the
    tokenizer only lowercases plain words and applies BPE merges to their bytes, those words take a vectorized path.
    """

    definition: str
    by_words: bool = False
    merges: Merges | None = None
    _known: pa.Table = field(
        default_factory=_WORD_CACHE_SCHEMA.empty_table, init=False, repr=False
    )

    @classmethod
    def load(cls, file: str, by_words: bool = False) -> TextEncoder:
        """Load a tokenizer from a path, or from a bare file name resolved against ``$TOKENIZER_DIR``."""
        path = (
            file
            if os.path.dirname(file)
            else os.path.join(os.environ["TOKENIZER_DIR"], file)
        )
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        text_ids, *per_word_ids = (
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in (_PROBE_TEXT, *_PROBE_TEXT.split())
        )
        if by_words and text_ids != sum(per_word_ids, []):
            raise ValueError(
                f"{file} doesn't drop white space, so it can't encode word by word"
            )
        definition = tokenizer.to_str()
        return cls(
            definition, by_words, _plain_word_merges(definition) if by_words else None
        )

    def highest_id(self) -> int:
        """Return the highest token id in the vocabulary."""
        return max(Tokenizer.from_str(self.definition).get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode one or more texts, returning the concatenated token ids and per-text offsets."""
        if not self.by_words:
            encoded = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.concatenate(
                [np.array(ids, np.uint32) for ids in encoded]
            ), lengths_to_offsets([*map(len, encoded)])
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        data, offsets = flatten_bytes(
            self._ids_of(words.dictionary.cast(pa.string())).take(words.indices)
        )
        return data.view(np.uint32), offsets[word_lists.offsets.to_numpy()] // 4

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Encode distinct words through the cache. Common words appear first, so a full cache evicts its newer half."""
        if self._known.nbytes > _REMEMBERED_BYTES:
            self._known = self._known.take(np.arange(len(self._known) // 2))
        word_indices = pc.index_in(self._known["word"], words)
        hits = word_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_entries = pa.table(
            [words.take(misses), self._encode_words(words.take(misses))],
            schema=_WORD_CACHE_SCHEMA,
        )
        ids = pa.concat_tables(
            [self._known.filter(word_indices.is_valid()), new_entries]
        )["ids"].combine_chunks()
        self._known = (
            pa.concat_tables([self._known, new_entries]) if len(misses) else self._known
        )
        return ids.take(np.append(hits, misses).argsort())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        if self.merges is None:
            return self._by_library(words)
        matches = pc.extract_regex(
            words, f"^(?P<letters>[{_LETTERS}]+)(?P<mark>[{_MARKS}]?)$"
        )
        merged = (
            self.merges.merge(pc.utf8_lower(group).cast(pa.binary()))
            for group in matches.drop_null().flatten()
        )
        letter_ids, mark_ids = (
            to_binary_array(ids.values.to_numpy(), ids.offsets.to_numpy())
            for ids in merged
        )
        matched_ids = pc.binary_join_element_wise(letter_ids, mark_ids, b"")
        unmatched_words = words.filter(matches.is_null())
        matched_first_order = np.argsort(np.asarray(matches.is_null()), kind="stable")
        return pa.concat_arrays([matched_ids, self._by_library(unmatched_words)]).take(
            matched_first_order.argsort()
        )

    def _by_library(self, words: pa.Array) -> pa.Array:
        ids = [np.zeros(0, np.uint32)]
        word_indices = [np.zeros(0, np.int64)]
        for start in range(0, len(words), _WORDS_PER_BATCH):
            batch = words.slice(start, _WORDS_PER_BATCH).to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            word_indices.append(start + np.array(encoding.word_ids, np.int64))
        return to_binary_array(
            np.concatenate(ids),
            lengths_to_offsets(
                np.bincount(np.concatenate(word_indices), minlength=len(words))
            ),
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)


def _plain_word_merges(definition: str) -> Merges | None:
    """Return the BPE merges if they reproduce the tokenizer's ids on probe words for every letter and mark, else None."""
    try:
        candidate = TextEncoder(definition, by_words=True, merges=Merges.of(definition))
    except (KeyError, TypeError):
        return None
    letters = re.findall(
        f"[{_LETTERS}]", "".join(map(chr, range(ord(max(_LETTERS)) + 1)))
    )
    probe_words = pa.array(
        f"{letter}ther{letter}{mark}" for letter in letters for mark in ["", *_MARKS]
    )
    return (
        candidate.merges
        if candidate._encode_words(probe_words) == candidate._by_library(probe_words)
        else None
    )
