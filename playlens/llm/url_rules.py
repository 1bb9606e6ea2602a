"""Judging urls by wildcard rules, all rules in one pass over each url.

Every rule is a glob. The globs are laid side by side in the bits of a few
64-bit words, one bit for each symbol, and a url moves all of them on together,
byte by byte: a shift takes every rule to its next symbol, and the masks of the
byte keep the rules that accept it there (the Shift-And automaton).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of automaton states that a task holds at a time.
STATE_BYTES = 1 << 24

SLASH = ord("/")
LATER_BYTE = np.arange(0x80, 0xC0)  # the bytes of a UTF-8 character after its first


def symbols(glob: str) -> list[str | int]:
    """The glob's symbols: bytes as numbers, and the wildcards ``?``, ``*`` and ``**``; a backslash makes the next character plain."""
    found: list[str | int] = []
    k = 0
    while k < len(glob):
        if glob.startswith("**", k):
            found.append("**")
            k += 2
            continue
        if glob[k] in "*?":
            found.append(glob[k])
        else:
            k += glob[k] == "\\" and k + 1 < len(glob)
            found.extend(glob[k].encode())
        k += 1
    return found


class GlobSet:
    """Finds the first of many globs that matches a whole text.

    ``?`` stands for one character and ``*`` for any number of them, neither for
    a slash; ``**`` stands for any text.
    """

    def __init__(self, globs: Sequence[str]):
        parsed = [symbols(g) for g in globs]
        bits = sum(1 + sum(s not in ("*", "**") for s in p) for p in parsed)
        self.words = max(1, -(-bits // 64))
        enter, stay = np.zeros((2, 256, 64 * self.words), bool)
        first, last = np.zeros((2, 64 * self.words), bool)
        self.owner = np.full(64 * self.words, -1)
        at = 0
        for k, glob in enumerate(parsed):
            first[at] = True
            for s in glob:
                if s in ("*", "**"):
                    keeps_slash = stay[SLASH, at] or s == "**"
                    stay[:, at] = True
                    stay[SLASH, at] = keeps_slash
                    continue
                at += 1
                if s == "?":
                    enter[:, at] = True
                    enter[SLASH, at] = enter[LATER_BYTE, at] = False
                    stay[LATER_BYTE, at] = True
                else:
                    enter[s, at] = True
            last[at], self.owner[at] = True, k
            at += 1
        self.enter, self.stay, self.first, self.last = map(self._packed, (enter, stay, first, last))

    @staticmethod
    def _packed(bits: np.ndarray) -> np.ndarray:
        return np.packbits(bits, axis=-1, bitorder="little").view("<u8")

    def _run(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The number of the first matching glob of each text, or -1; the longest texts come first."""
        states = np.tile(self.first, (len(starts), 1))
        for t in range(int(sizes[0]) if len(sizes) else 0):
            going = int(np.searchsorted(-sizes, -t))  # texts longer than t
            byte = data[starts[:going] + t]
            now = states[:going]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            states[:going] = moved & self.enter[byte] | now & self.stay[byte]
        ended = states & self.last
        word = (ended != 0).argmax(1)
        bit = ended[np.arange(len(ended)), word]
        lowest = np.frexp((bit & (~bit + np.uint64(1))).astype(float))[1] - 1
        return np.where(bit == 0, -1, self.owner[64 * word + np.maximum(lowest, 0)])

    def match(self, texts: pa.Array) -> np.ndarray:
        """The number of the first glob that matches each text; -1 for none, and for null."""
        texts = texts.cast(pa.large_binary())
        if not len(texts):
            return np.zeros(0, int)
        _, ends, data = texts.buffers()
        ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        sizes = np.diff(ends)
        order = np.argsort(-sizes, kind="stable")
        found = np.empty(len(texts), int)
        step = max(1, STATE_BYTES // (8 * self.words))
        for k in range(0, len(order), step):
            part = order[k : k + step]
            found[part] = self._run(data, ends[part], sizes[part])
        found[texts.is_null().to_numpy(zero_copy_only=False)] = -1
        return found


def first_match(text: Column, globs: Sequence[str]) -> Column:
    """The number (from 0) of the first glob that matches a text column; null if none does."""
    rules = GlobSet(globs)

    @F.arrow_udf("int")
    def matched(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            found = rules.match(texts)
            yield pa.array(found, pa.int32(), mask=found < 0)

    return matched(text)


def domain_glob(rule: str) -> str:
    """The glob of a rule ``host/path``: its host and all subdomains, and every path that starts with the rule's."""
    plain = "".join("\\" + c if c in "*?\\" else c for c in rule)
    return f"*.{plain}**"


def judged_urls(
    pages: DataFrame,
    domains: dict[str, str],
    globs: dict[str, str] | None = None,
    otherwise: str = "allow",
    url: str = "url",
) -> DataFrame:
    """pages with host, path, rule, glob and verdict.

    ``domains`` maps rules ``host/path`` to verdicts; the longest that fits a url
    decides (equally long ones: the first given). ``globs`` maps globs over
    ``.host/path`` to verdicts for urls that no such rule fits; the first that
    matches decides. ``rule`` and ``glob`` name what decided, and at most one is
    set. Urls that nothing matches get the verdict ``otherwise``.

    The host is what follows the first ``://``, with A-Z in lower case, and the
    path what follows the host, without query and fragment. Both are empty for a
    null url and one without ``://``. Repeated rows are judged alike; columns of
    pages that have one of the new names are replaced.
    """
    globs = globs or {}
    rules = sorted(domains, key=lambda r: -len(r))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    address = pages.withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))})
    matched = first_match(F.concat(F.lit("."), "host", "path"), [*map(domain_glob, rules), *globs])
    names = F.array(*map(F.lit, [*rules, *globs])) if rules or globs else F.array().cast("array<string>")
    verdicts = F.array(*map(F.lit, [*(domains[r] for r in rules), *globs.values()])) if rules or globs else names
    found = address.withColumn("_match", matched)
    name, ruled = F.get(names, F.col("_match")), F.col("_match") < len(rules)
    return found.withColumns({
        "rule": F.when(ruled, name), "glob": F.when(~ruled, name),
        "verdict": F.coalesce(F.get(verdicts, F.col("_match")), F.lit(otherwise)),
    }).drop("_match")
