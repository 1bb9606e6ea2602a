"""Encoding texts with a word tokenizer one distinct word at a time.

For a tokenizer that splits at white space and drops it, a text's tokens are
those of its words in turn. Each distinct word goes through the library once.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of words and ids that a worker remembers before it starts afresh. Python needs a few times as much for them.
REMEMBERED_BYTES = 1 << 25


class WordEncoder:
    """Remembers the ids of each word as bytes, or with ``count`` their number."""

    def __init__(self, tokenizer: str, count: bool, end_id: int | None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core already
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(tokenizer)
        self.library.no_truncation()
        self.library.no_padding()
        #: The type of stored ids, as small as the vocabulary and the end id allow.
        self.kind = np.dtype("<u2" if max(self.library.get_vocab_size(), (end_id or 0) + 1) <= 2**16 else "<u4")
        self.count, self.known, self.bytes = count, {}, 0

    def _encoded(self, words: list[bytes]) -> list[int] | list[bytes]:
        """What is kept of each word. One text with all of them takes less time than many short ones."""
        plain = [w.decode() for w in words]
        found = self.library.encode(" ".join(plain), add_special_tokens=False)
        starts = np.fromiter((start for start, _ in found.offsets), np.int64, len(found.ids))
        ends = np.searchsorted(starts, np.cumsum([len(w) + 1 for w in plain])).tolist()
        if self.count:
            return np.diff(ends, prepend=0).tolist()
        ids, size = np.array(found.ids, self.kind).tobytes(), self.kind.itemsize
        return [ids[size * a : size * b] for a, b in zip([0, *ends], ends, strict=False)]

    def learn(self, words: Iterable[bytes]) -> dict:
        """What is kept of each word, with at least the given ones in it."""
        if self.bytes > REMEMBERED_BYTES:
            self.known.clear()
            self.bytes = 0
        new = list(set(words).difference(self.known))
        for start in range(0, len(new), 10_000):
            part = new[start : start + 10_000]
            self.known.update(zip(part, self._encoded(part), strict=True))
        self.bytes += sum(map(len, new)) + (8 * len(new) if self.count else sum(len(self.known[w]) for w in new))
        return self.known

    def encode(self, texts: pa.StringArray) -> pa.Array:
        """The ids of each text as bytes, none for a null. Each word is looked up once for all texts."""
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        words = split.flatten().cast(pa.binary()).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = self.learn(distinct)
        ids = pa.array(map(known.__getitem__, distinct), pa.large_binary(), size=len(distinct)).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), pa.scalar(b"", ids.type))


@lru_cache(maxsize=1)
def word_encoder(tokenizer: str, count: bool = False, end_id: int | None = None) -> WordEncoder:
    """The worker's encoder: the tasks that a worker runs one after another share the words they have learned."""
    return WordEncoder(tokenizer, count, end_id)
