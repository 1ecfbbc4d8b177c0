"""Byte-level BPE encoding and decoding.

A word starts as its bytes; again and again the neighbouring pair with the lowest
rank merges, until none can. A Python process keeps the ids of the distinct words
it meets, up to a fixed size, so most of a text costs a lookup for each word. Decoding
puts the tokens' byte strings together.
"""

from __future__ import annotations

import base64
import os
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.texts import Splitter, id_lists, in_place_of_text
from tarmac.sources.readers import read_table

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_RANK = 1 << 60
LONG = 100
MOST_WORD_BYTES = 100 << 20


class BytePairs:
    """Encoder and decoder for a rank file: base64 tokens and their ids."""

    def __init__(self, rank_file: str, split: str = SPLIT):
        with open(rank_file, "rb") as f:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.pieces = {rank: token for token, rank in self.ranks.items()}
        self.split = Splitter(split)
        self.known: dict[str, bytes] = {}
        self.room = MOST_WORD_BYTES

    def _merge(self, data: bytes) -> list[int]:
        """Ids of one word. ``cuts`` are the places between its parts, and ``pairs``
        the ranks of neighbouring parts: a merge takes out a cut and changes only
        the ranks beside it."""
        ranks, get = self.ranks, self.ranks.get
        if data in ranks:
            return [ranks[data]]
        if len(data) > LONG:
            return self._merge_long(data)
        cuts = list(range(len(data) + 1))
        pairs = [get(data[i:i + 2], NO_RANK) for i in range(len(data) - 1)]
        while pairs and (lowest := min(pairs)) != NO_RANK:
            i = pairs.index(lowest)
            del pairs[i], cuts[i + 1]
            if i:
                pairs[i - 1] = get(data[cuts[i - 1]:cuts[i + 1]], NO_RANK)
            if i < len(pairs):
                pairs[i] = get(data[cuts[i]:cuts[i + 2]], NO_RANK)
        return [ranks[data[a:b]] for a, b in zip(cuts, cuts[1:])]

    def _merge_long(self, data: bytes) -> list[int]:
        """The same with a heap of pairs, for words whose parts are too many to
        look through at each merge. ``ends[i]`` is where the part from i ends, or
        0 once it belongs to the part before it."""
        get, size = self.ranks.get, len(data)
        ends, before = list(range(1, size + 1)), list(range(-1, size))
        heap = [(rank, i, i + 2) for i in range(size - 1) if (rank := get(data[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = ends[start]
            if not middle or middle == size or ends[middle] != end:
                continue
            ends[start], ends[middle], before[end] = end, 0, start
            for i in (before[start], start):
                if i >= 0 and ends[i] < size:
                    rank = get(data[i:ends[ends[i]]])
                    if rank is not None:
                        heappush(heap, (rank, i, ends[ends[i]]))
        return [self.ranks[data[i:end]] for i, end in enumerate(ends) if end]

    def _word(self, word: str) -> bytes:
        ids = array("i", self._merge(word.encode("utf-8", "replace"))).tobytes()
        # Frequent words come early, so a full table already holds them.
        if self.room > 0:
            self.known[word] = ids
            self.room -= 200 + len(word) + len(ids)
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text; none for a null or empty one."""
        get = self.known.get
        return np.frombuffer(b"".join([get(w) or self._word(w) for w in self.split(text or "")]), np.int32)

    def decode(self, ids) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def byte_pairs(rank_file: str) -> BytePairs:
    """One encoder for each rank file and Python process."""
    return BytePairs(rank_file)


def encoded(docs: DataFrame, rank_file: str, decode: bool = False) -> DataFrame:
    """``docs`` with ``ids``, the tokens of the whole text, in place of ``text``; with
    ``decode`` also ``decoded``, the bytes that they stand for.

    Special strings in a text are ordinary text. Null and empty texts have no
    tokens; repeated rows are encoded alike; no rows give none. Columns of these
    two names are replaced.
    """

    def work(texts):
        pairs = byte_pairs(rank_file)
        ids = [pairs.encode(t) for t in texts]
        return [id_lists(ids), *([pa.array(map(pairs.decode, ids), pa.binary())] if decode else [])]

    return in_place_of_text(docs, "ids array<int>" + ", decoded binary" * decode, work)


def token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: the tokens of each
    text and what they decode to, as digests that show any difference."""
    return encoded(docs.select("doc_id", "text"), rank_file, decode=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def run_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return token_digests(read_table(spark, folder, "documents"),
                         os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
