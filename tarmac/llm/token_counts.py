"""Token counts at every prefix of a text.

Byte-pair encoding of a prefix is not a prefix of the encoding: "th" may be one
token and "thx" two. But the last token of each prefix follows from an earlier
prefix: it is the one token that ends there and may stand after that prefix's
last token. A dynamic program over the prefixes of each distinct piece thus gives
the exact count at all of them. A document's table is its pieces' tables in a row,
so any later question about budgets or truncation is answered without encoding.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache
from operator import sub

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.readers import read_table

SHORT = ["'s", "'t", "'re", "'ve", "'m", "'ll", "'d"]
RUN = r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+"
#: A run of white space is split differently once a word follows, so it stands
#: together with that word; every other piece stands alone.
UNIT = regex.compile(
    rf"\s\s+(?:(?<! )(?:{'|'.join(SHORT)})|{RUN})?|{'|'.join(SHORT)}| ?\p{{L}}+| ?\p{{N}}+| ?[^\s\p{{L}}\p{{N}}]+|\s")
SPACES = regex.compile(r"\s\s+")
STEP = np.int16
MOST_UNITS = 1_000_000


def _byte_letters() -> dict[str, int]:
    """The letter that vocabulary files write for each byte: itself if it is
    printable, else the next one from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixCounter:
    """Counts tokens of the byte-level BPE vocabulary in a tokenizer JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = _byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.rank = {(raw(a), raw(b)): i for i, (a, b) in reversed(list(enumerate(merges)))}
        self.tokens = {a + b for a, b in self.rank} | {bytes([b]) for b in range(256)}
        self.longest = max(map(len, self.tokens))
        special = [t["content"] for t in spec.get("added_tokens", [])]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.may_follow: dict[tuple[bytes, bytes], bool] = {}
        self.tables: dict[str, bytes] = {}

    def encode(self, piece: bytes) -> list[bytes]:
        """Plain BPE of a short piece: the lowest-ranked pair merges first."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            best = min(range(len(parts) - 1), key=lambda i: self.rank.get((parts[i], parts[i + 1]), 1 << 60))
            if (parts[best], parts[best + 1]) not in self.rank:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def _fits(self, before: bytes, token: bytes) -> bool:
        """Whether ``token`` stands after ``before`` in an encoding; remembered."""
        want = [before, token] if before else [token]
        fits = self.may_follow[before, token] = self.encode(before + token) == want
        return fits

    def _piece(self, piece: str) -> list[int]:
        """Token counts of the prefixes of one piece, one for each character."""
        data = piece.encode("utf-8", "surrogatepass")
        last, count = [b""], [0]
        tokens, follows = self.tokens, self.may_follow
        for end in range(1, len(data) + 1):
            for start in range(max(0, end - self.longest), end):
                token = data[start:end]
                if token in tokens:
                    pair = last[start], token
                    if follows[pair] if pair in follows else self._fits(*pair):
                        last.append(token)
                        count.append(count[start] + 1)
                        break
        if len(data) == len(piece):
            return count[1:]
        # A byte that does not continue a character ends the one before it.
        return [count[i] for i in range(1, len(data)) if data[i] & 0xC0 != 0x80] + [count[-1]]

    def _unit(self, unit: str) -> list[int]:
        """The same for a unit; its prefixes may fall into several pieces."""
        if unit in SHORT:
            return [self._piece(p)[-1] if p in SHORT or len(p) == 1 else self._piece("'")[-1] + self._piece(p[1:])[-1]
                    for p in (unit[:i] for i in range(1, len(unit) + 1))]
        spaces = SPACES.match(unit)
        if not spaces:
            return self._piece(unit)
        run, rest = self._piece(spaces[0]), unit[spaces.end():]
        if not rest:
            return run
        if spaces[0][-1] == " ":
            return run + [run[-2] + n for n in self._piece(" " + rest)[1:]]
        before = run[-2] + self._piece(spaces[0][-1])[-1]
        return run + [before + n for n in self._unit(rest)]

    def _table(self, unit: str) -> bytes:
        table = self.tables.get(unit)
        if table is None:
            if len(self.tables) >= MOST_UNITS:
                self.tables.clear()
            counts = self._unit(unit)
            table = self.tables[unit] = array("h", map(sub, counts, [0, *counts])).tobytes()
        return table

    def prefix_steps(self, text: str | None) -> bytes:
        """How the token count changes with each character of ``text``.

        A special token's string counts one at its end (its other characters
        change nothing), as it is a token only when complete.
        """
        if not text:
            return b""
        out, at, get = [], 0, self.tables.get
        marks = list(self.special.finditer(text)) if self.special else []
        for mark in [*marks, None]:
            part = text[at:mark.start() if mark else len(text)]
            out += [get(u) or self._table(u) for u in UNIT.findall(part)]
            if mark:
                out.append(np.array([0] * (len(mark[0]) - 1) + [1], STEP).tobytes())
                at = mark.end()
        return b"".join(out)


@lru_cache(maxsize=2)
def counter(path: str) -> PrefixCounter:
    """One counter for each vocabulary and Python process."""
    return PrefixCounter(path)


def token_total(steps: bytes) -> int:
    return int(np.frombuffer(steps, STEP).sum(dtype=np.int64))


def longest_prefix(steps: bytes, budget: int) -> int:
    """The most characters of the text that ``budget`` tokens hold."""
    counts = np.cumsum(np.frombuffer(steps, STEP), dtype=np.int64)
    fits = np.flatnonzero(counts <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


def prefix_tables(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with ``prefix_steps``, two bytes for each character of the text:
    the change of the exact token count. Their running sum is the count at every
    prefix. Null and empty texts have an empty table."""

    @F.pandas_udf("binary")
    def steps(texts: pd.Series) -> pd.Series:
        of = counter(vocabulary).prefix_steps
        return pd.Series([of(t) for t in texts], dtype="object")

    return docs.select("*", steps("text").alias("prefix_steps"))


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` read off the prefix tables; the
    tables themselves stay in the tasks."""

    @F.pandas_udf("long")
    def total(texts: pd.Series) -> pd.Series:
        of = counter(vocabulary).prefix_steps
        return pd.Series([token_total(of(t)) for t in texts], dtype="int64")

    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          total("text").alias("n_tokens"))
    return counted.select("*", (F.col("n_tokens") > limit).alias("over_limit"))


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    return count_tokens(read_table(spark, folder, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
