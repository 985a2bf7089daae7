"""Encode texts as token ids. Words repeat across a corpus, so each task tokenizes a distinct word only once."""

from collections.abc import Sequence
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cartlens.llm.text import Parts, sizes_to_offsets, utf8_bytes

# A task clears its word cache once the estimated size exceeds this limit.
MAX_MEMO_BYTES = 80 << 20
_BYTES_PER_ENTRY = 150
_WORDS_PER_CALL = 256
# A rare word that vocabularies encode as a single token. It delimits words that are encoded in one call.
_SEPARATOR = " ½"
_PROBE_TEXT = "It's 3.50, said  Zoë!\nSee the U.S. map; who's there?  (No one.) a.b,c é. ß#x$y%z&w*v:u"

_IS_LETTER = np.array(
    [chr(byte).isascii() and chr(byte).isalpha() for byte in range(256)]
)
_IS_PUNCTUATION = np.array([chr(byte) in ".,;:!?#$%&*" for byte in range(256)])


def _split_into_words(texts: pa.Array) -> pa.Array:
    """Split after a visible character followed by a space, and after a letter followed by punctuation."""
    data, text_offsets = utf8_bytes(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    # Two-byte UTF-8 characters are never whitespace unless their lead byte is 0xC2.
    is_visible[1:] |= (data[:-1] > 0xC2) & (data[:-1] < 0xE0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (data[1:] == 0x20)
    before_punctuation = np.flatnonzero(_IS_PUNCTUATION[data[1:]])
    is_boundary[before_punctuation + 1] = _IS_LETTER[data[before_punctuation]]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return pa.LargeListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets), words
    )


class Encoder:
    """Encodes texts using a ``tokenizers`` file and an end-of-document id. The file is serialized with the tasks.

    A probe text detects tokenizers whose tokens span word boundaries; those receive whole texts instead. With
    ``spell_out_specials``, special tokens in a text are encoded as plain text, so no document can inject an end token.
    """

    def __init__(
        self, tokenizer_file: str, end_id: int, spell_out_specials: bool = False
    ):
        self.definition = Path(tokenizer_file).read_text("utf-8")
        self.end_id = end_id
        self.spell_out_specials = spell_out_specials
        tokenizer = self._load()
        self.dtype = np.dtype(
            "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )
        words = _split_into_words(pa.array([_PROBE_TEXT]))[0].as_py()
        word_encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        self.works_by_word = (
            word_encoding.ids
            == tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        )
        self._divider_ids = tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids
        self._memo, self._memo_bytes = {}, 0

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self.spell_out_specials
        return tokenizer

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return self._load()

    def _encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-word counts. One delimited string encodes much faster than a list."""
        text = _SEPARATOR.join(words) + _SEPARATOR
        if (
            self.works_by_word
            and len(self._divider_ids) == 1
            and text.count(_SEPARATOR[-1]) == len(words)
        ):
            ids = np.array(
                self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids,
                self.dtype,
            )
            separator_indices = np.flatnonzero(ids == self._divider_ids)
            if len(separator_indices) == len(words):
                return (
                    np.delete(ids, separator_indices),
                    np.diff(separator_indices, prepend=-1) - 1,
                )
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoded.ids, self.dtype), np.bincount(
            np.array(encoded.word_ids, int), minlength=len(words)
        )

    def _ids_of(self, words: list[str]) -> pa.Array:
        if self._memo_bytes > MAX_MEMO_BYTES:
            self._memo, self._memo_bytes = {}, 0
        encoded_words = list(map(self._memo.get, words))
        for miss_indices in batched(
            [i for i, ids in enumerate(encoded_words) if ids is None], _WORDS_PER_CALL
        ):
            uncached = [words[i] for i in miss_indices]
            ids, token_counts = self._encode_words(uncached)
            packed = ids.tobytes()
            offsets = sizes_to_offsets(token_counts * ids.itemsize).tolist()
            for i, word, (start, end) in zip(miss_indices, uncached, pairwise(offsets)):
                encoded_words[i] = self._memo[word] = packed[start:end]
            self._memo_bytes += (
                _BYTES_PER_ENTRY * len(uncached) + sum(map(len, uncached)) + len(packed)
            )
        return pa.array(encoded_words, pa.large_binary())

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text, with the end-of-document id appended."""
        unsplit = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32), texts
        )
        words = Parts.of_lists(
            _split_into_words(texts) if self.works_by_word else unsplit
        )
        data, offsets = utf8_bytes(
            self._ids_of(words.distinct.to_numpy(zero_copy_only=False).tolist()).take(
                words.ids
            )
        )
        ids = data.view(self.dtype)
        end_token = np.array([self.end_id], self.dtype)
        text_offsets = offsets[sizes_to_offsets(words.count())] // self.dtype.itemsize
        return [
            np.concatenate([ids[start:stop], end_token])
            for start, stop in pairwise(text_offsets.tolist())
        ]
