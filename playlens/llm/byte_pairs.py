"""Byte-pair encoding of many words together, by the prefixes that they share."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.runs import handing_back, slices

_SPACE = "\t-\r \x85\xa0  -     　"
#: White space with the word after it. No token of a byte-level tokenizer reaches from a word into the white space that follows.
STRETCH = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: A word with white space before it.
SPACED = re.compile(f"[{_SPACE}]+[^{_SPACE}]+")


#: Bytes of text and ids that an encoder remembers. Python needs some ten times as much for them.
REMEMBERED_BYTES = 1 << 24


class BytePairs:
    """The merges of a byte-level tokenizer file."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = re.compile("|".join(f"({re.escape(t)})" for t in self.special) or "(?!)")
        # Only the rules that split text into words are the library's; with its own copy of the vocabulary it needs far more memory.
        rules = spec | {"added_tokens": [], "post_processor": None, "model": {"type": "BPE", "vocab": {}, "merges": []}}
        self.splitter = Tokenizer.from_str(json.dumps(rules)).pre_tokenizer
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        #: For two tokens, when they merge; for a token, when and from what it was merged.
        self.merged = {(self.ids[a], self.ids[b]): when for when, (a, b) in enumerate(merges)}
        self.made = {self.ids[a + b]: (when, self.ids[a], self.ids[b]) for when, (a, b) in enumerate(merges)}
        #: For a token, the texts of tokens met after it, with their ids, or -1 if a merge crosses the border.
        self.after: defaultdict[int, dict[str, int]] = defaultdict(dict)
        #: Tokens that encode their own text; the others never come out of an encoding.
        self.tokens = {text: i for text, i in self.ids.items() if i not in self.made or self._apart(*self.made[i][1:], self.made[i][0])}

    @cached_property
    def bytes(self) -> pa.Array:
        """The bytes of every id, for decoding."""
        alphabet = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in alphabet]
        byte = {chr(b): b for b in alphabet} | {chr(256 + k): b for k, b in enumerate(rest)}
        known = {i: bytes(map(byte.__getitem__, text)) for text, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        return pa.array(map(known.get, range(max(known) + 1)), pa.large_binary(), size=max(known) + 1)

    def _apart(self, left: int, right: int, until: int | None = None) -> bool:
        """Whether no merge ever crosses from one token into the next.

        Both are taken apart again, the latest merge first. At each moment, the
        pieces on both sides of the border would merge if their merge came
        before those that used them up; of equal merges, the left one comes first.
        With ``until``, the merge of both whole tokens at that time is allowed.
        """
        left_used = right_used = len(self.merged) if until is None else until
        whole = until is not None
        while True:
            when = self.merged.get((left, right))
            if when is not None and not whole and when < left_used and when <= right_used:
                return False
            whole = False
            (a, _, inner), (b, first, _) = self.made.get(left, (-1, 0, 0)), self.made.get(right, (-1, 0, 0))
            if a < 0 and b < 0:
                return True
            if a > b:
                left, left_used = inner, a
            else:
                right, right_used = first, b

    def encode_all(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """The ids of each word, in the order of a trie.

        Sorted words follow a walk through their trie from its root, branch by
        branch. ``last`` holds, for each prefix on the way to the present node, the
        last token of its encoding. A branch starts from what its prefix has left.
        """
        last: list[int] = []  # by length of the prefix, less 1
        long: list[int] = []
        before, tokens, after = "", self.tokens, self.after
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word, strict=False):
                if a != b:
                    break
                shared += 1
            del last[shared:], long[shared:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - 1, 0, -1):  # one token fits, mostly a short one
                    text = word[start:end]
                    met = after[last[start - 1]]
                    token = met.get(text)
                    if token is None:
                        token = tokens.get(text)
                        if token is None:
                            continue
                        if not self._apart(last[start - 1], token):
                            token = -1
                        met[text] = token
                    if token >= 0:
                        break
                else:
                    start, token = 0, tokens[word[:end]]
                last.append(token)
                long.append(end - start)
            ids, end = [], len(word)
            while end:
                ids.append(last[end - 1])
                end -= long[end - 1]
            before = word
            yield word, ids[::-1]


def _joined(parts: pa.Array, ends: Sequence[int]) -> pa.Array:
    """The parts between each two ends as one value."""
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), parts), pa.scalar(b"", parts.type))


class TextEncoder:
    """Remembers the ids of the stretches of text met last, as 32-bit little-endian integers."""

    def __init__(self, path: str, remembered: int = REMEMBERED_BYTES):
        self.pairs, self.remembered = BytePairs(path), remembered
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.size = 0

    def learn(self, stretches: list[str]) -> None:
        """Makes ``known`` hold the given stretches. Others that were not met for long are forgotten."""
        if self.size > self.remembered // 2:
            self.earlier, self.known, self.size = self.known, {}, 0
            if sum(map(len, self.pairs.after.values())) > self.remembered // 64:
                self.pairs.after.clear()
        pairs, known, new = self.pairs, self.known, []
        for s in stretches:
            if s not in known:
                ids = self.earlier.pop(s, None)
                if ids is None:
                    new.append(s)
                else:
                    known[s] = ids
                    self.size += len(s) + len(ids)
        # Words end where white space follows, so stretches that begin with it are split into words as one text.
        joined, alone = [], []
        for s in new:
            (joined if SPACED.fullmatch(s) and not pairs.split_special.search(s) else alone).append(s)
        split = pairs.splitter.pre_tokenize_str("".join(joined))
        parts = {s: [p if p in pairs.special else [w for w, _ in pairs.splitter.pre_tokenize_str(p)] for p in pairs.split_special.split(s) if p] for s in alone}
        words = {w for w, _ in split}.union(w for found in parts.values() for p in found if isinstance(p, list) for w in p)
        encoded = dict(pairs.encode_all(words))
        ends = [0, *accumulate(4 * len(found) for found in encoded.values())]
        packed = np.fromiter(chain.from_iterable(encoded.values()), "<u4", ends[-1] // 4).tobytes()
        ids = {w: packed[a:b] for w, a, b in zip(encoded, ends, ends[1:], strict=False)}
        rest = iter(split)
        for s, end in zip(joined, accumulate(map(len, joined)), strict=True):
            word, (_, reached) = next(rest)
            whole = [ids[word]]
            while reached < end:
                word, (_, reached) = next(rest)
                whole.append(ids[word])
            known[s] = b"".join(whole)
        for s, found in parts.items():
            known[s] = b"".join(b"".join(map(ids.__getitem__, p)) if isinstance(p, list) else np.array([pairs.special[p]], "<u4").tobytes() for p in found)
        self.size += sum(len(s) + len(known[s]) for s in new)

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = [STRETCH.findall(t) for t in texts]
        stretches = pa.array([*chain.from_iterable(found)], pa.large_string()).dictionary_encode()
        distinct = stretches.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.learn(distinct)
        ids = pa.array([*map(self.known.__getitem__, distinct)], pa.large_binary())
        return _joined(ids.take(stretches.indices), np.cumsum([0, *map(len, found)])).to_pylist()

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        together, size = [], 0
        for text in texts:
            together.append(text)
            size += len(text)
            if size > self.remembered // 16:  # what is learned at a time needs many times the texts' memory
                yield from self._encode(together)
                together, size = [], 0
        yield from self._encode(together)

    def decode(self, ids: bytes) -> str:
        found = self.pairs.bytes.take(pa.array(np.frombuffer(ids, "<u4")))
        return _joined(found, [0, len(found)])[0].as_py().decode("utf-8", "replace")


@lru_cache(maxsize=1)
def text_encoder(tokenizer: str) -> TextEncoder:
    """The worker's encoder: the tasks that a worker runs one after another share what they have learned."""
    return TextEncoder(tokenizer)


def _digests(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in slices(batches):
            sizes, coded, decoded = [], [], []
            for ids in encoder.encode([t or "" for t in batch.column("text").to_pylist()]):
                sizes.append(len(ids) // 4)
                coded.append(hashlib.sha256(ids).hexdigest())
                decoded.append(hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(coded, pa.string()), pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return run


def _encoded(tokenizer: str, remembered: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer, remembered)
        for batch in slices(batches):
            ids = [np.frombuffer(x, "<i4") for x in encoder.encode([t or "" for t in batch.column("text").to_pylist()])]
            ends = np.cumsum([0, *map(len, ids)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.array([], "<i4"), *ids])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    return run


def _decoded(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer)
        for batch in slices(batches):
            found = [None if ids is None else encoder.decode(np.array(ids, "<u4").tobytes()) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string())], ["doc_id", "text"])

    return run


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))


def encode_texts(docs: DataFrame, tokenizer: str, remembered: int = REMEMBERED_BYTES) -> DataFrame:
    """(doc_id, ids) for each document, as the tokenizers library encodes it without added tokens.

    tokenizer is the file of a byte-level tokenizer, at the same path on every
    executor. A null text counts as empty; doc_ids are kept as they are. Other
    columns are ignored. With less ``remembered``, tasks need less memory and more time.
    """
    return _texts(docs).mapInArrow(handing_back(_encoded(tokenizer, remembered)), "doc_id bigint, ids array<int>")


def decode_ids(rows: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, text) for each row (doc_id, ids), as encode_texts() returns them.

    Null ids give a null text. Other columns are ignored.
    """
    known = rows.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("ids").cast("array<int>").alias("ids"))
    return known.mapInArrow(handing_back(_decoded(tokenizer)), "doc_id bigint, text string")


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encodes and decodes each document: doc_id, n_tokens, ids_sha256, decoded_sha256.

    ids are hashed as 32-bit little-endian integers, the decoded text in UTF-8.
    Nulls are as in encode_texts().
    """
    return _texts(docs).mapInArrow(handing_back(_digests(tokenizer)), "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
