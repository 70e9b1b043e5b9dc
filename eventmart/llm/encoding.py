"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from functools import cached_property
from itertools import pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from eventmart.llm.chunks import CachingWordEncoder, offsets, strings

_WHITESPACE_PROBE = " Two  words,\tthen\nanother line. "


class TextEncoder:
    """Encodes texts without special tokens and appends ``end_id`` to each.

    If a tokenizer drops whitespace, a text's ids are the concatenation of its words' ids, and
    ``by_word`` saves most of the work by encoding each distinct word once. The file is read on the
    driver and serialized with the tasks, so executors do not need a local copy.
    """

    def __init__(self, tokenizer_file: str, end_id: int, by_word: bool = False):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._by_word = by_word
        tokenizer = self._load()
        max_id = max(end_id, *tokenizer.get_vocab().values())
        self.id_bytes = 2 if max_id < 1 << 16 else 4
        self._dtype = f"<u{self.id_bytes}"
        self._end = end_id.to_bytes(self.id_bytes, "little")
        if by_word:
            text_ids, *ids_per_word = (
                tokenizer.encode(text, add_special_tokens=False).ids
                for text in (_WHITESPACE_PROBE, *_WHITESPACE_PROBE.split())
            )
            if text_ids != [
                token_id for word_ids in ids_per_word for token_id in word_ids
            ]:
                raise ValueError("by_word needs a tokenizer that drops white space")

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids as little-endian integers of ``id_bytes`` bytes."""
        if self._by_word:
            ids, bounds = self._words(texts)
            sequences = (ids[start:end] for start, end in pairwise(bounds))
        else:
            sequences = (
                np.array(
                    self._tokenizer.encode(text, add_special_tokens=False).ids,
                    self._dtype,
                )
                for text in strings(texts)
            )
        return [sequence.tobytes() + self._end for sequence in sequences]

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return self._load()

    @cached_property
    def _words(self) -> CachingWordEncoder:
        return CachingWordEncoder(self._encode_words, self._dtype)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids = np.array(encoding.ids, self._dtype).tobytes()
        token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        word_starts = offsets(np.fromiter(map(len, words), np.int64) + 1)
        bounds = np.searchsorted(token_starts, word_starts) * self.id_bytes
        return [ids[start:end] for start, end in pairwise(bounds.tolist())]
