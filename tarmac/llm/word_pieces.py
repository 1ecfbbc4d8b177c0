"""BPE with word ends: encoding by the last token of every prefix, and decoding.

The encoding of a prefix ends in one certain token. It is the vocabulary entry
that ends there and that no merge ever joins with the last token of what stands
before it. An automaton finds all entries that end at each place of a word, so one
walk over the word stores the last token of every prefix; stepping back from the
end gives the ids. Time grows with a word's length, not with its square.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.texts import Splitter, id_lists, in_place_of_text
from tarmac.llm.token_counts import _byte_letters as byte_letters
from tarmac.sources.readers import read_table

#: How the text is cut into words; white space is dropped.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
#: Stands for the end of a word; no byte is written as this letter.
END = "\n"
NEVER = 1 << 60
MOST_PAIRS = 300_000
MOST_WORD_BYTES = 80 << 20


class WordPieces:
    """Encoder and decoder for the word-end BPE vocabulary in a tokenizer JSON file.

    Tokens are numbered as they come into being: first the single letters, then
    one for each merge. ``parts`` holds the two tokens that each merge joins.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocabulary, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        names = [letter + end for end in ("", suffix) for letter in self.letters.values()]
        number = {name: i for i, name in enumerate(names)}
        self.singles = len(names)
        self.parts: list[tuple[int, int] | None] = [None] * self.singles
        self.joined: dict[tuple[int, int], int] = {}
        for a, b in merges:
            pair = number[a], number[b]
            self.joined[pair] = number[a + b] = len(names)
            self.parts.append(pair)
            names.append(a + b)
        self.ids = [vocabulary[name] for name in names]
        written = [name.removesuffix(suffix) + END if name.endswith(suffix) and name != suffix else name for name in names]
        self.size = list(map(len, written))
        self.entries = ahocorasick.Automaton()
        for i, text in enumerate(written):
            # An entry whose parts always merge with others first never arises.
            if not self.parts[i] or self._apart(*self.parts[i], i):
                self.entries.add_word(text, i)
        self.entries.make_automaton()
        self.apart: dict[tuple[int | None, int], bool] = {}
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special = {text: array("i", [i]).tobytes() for text, i in special.items()}
        longest_first = sorted(map(re.escape, special), key=len, reverse=True)
        self.marks = re.compile(f"({'|'.join(longest_first)})") if special else None
        self.names = {i: name for name, i in vocabulary.items()} | {i: text for text, i in special.items()}
        self.split = Splitter(WORD)
        self.known: dict[str, bytes] = {}
        self.room = MOST_WORD_BYTES

    def _apart(self, left: int, right: int, before: int = NEVER) -> bool:
        """Whether no merge made before number ``before`` joins two neighbours.

        Undoes the merges of both, latest first, and looks at each pair that met
        at the border on the way. Of two equal tokens the left one is made first.
        """
        while self.joined.get((left, right), NEVER) >= before:
            if max(left, right) < self.singles:
                return True
            if left > right:
                before, left = left, self.parts[left][1]
            else:
                before, right = right + 1, self.parts[right][0]
        return False

    def _may_meet(self, left: int, right: int) -> bool:
        if len(self.apart) >= MOST_PAIRS:
            self.apart.clear()
        found = self.apart[left, right] = self._apart(left, right)
        return found

    def _word(self, word: str) -> bytes:
        """Ids of one word of any length, remembered while there is room."""
        text = word if word.isascii() and word.isalnum() else "".join(
            map(self.letters.__getitem__, word.encode("utf-8", "replace")))
        last: list[int | None] = [None] * (len(text) + 1)
        size, apart = self.size, self.apart
        for end, token in self.entries.iter(text + END):
            if last[end] is None:
                start = end - size[token]
                if start >= 0:
                    pair = last[start], token
                    if not (apart[pair] if pair in apart else self._may_meet(*pair)):
                        continue
                last[end] = token
        at, found = len(text), []
        while at >= 0:
            found.append(self.ids[last[at]])
            at -= size[last[at]]
        ids = array("i", reversed(found)).tobytes()
        # Frequent words come early, so a full table already holds them.
        if self.room > 0:
            self.known[word] = ids
            self.room -= 200 + len(word) + len(ids)
        return ids

    def _words(self, text: str) -> list[str]:
        """The words of a text: composed (NFC), each letter in lower case. A capital
        sigma at a word's end is no exception."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.split(text.lower())

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text; none for a null or empty one. The string
        of a special token stands for that token."""
        if not text:
            return np.empty(0, np.int32)
        get, out = self.known.get, []
        for part in self.marks.split(text) if self.marks else [text]:
            mark = self.special.get(part)
            out += [mark] if mark else [get(w) or self._word(w) for w in self._words(part)]
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids) -> str:
        """The names of the tokens, with spaces between."""
        return " ".join(map(self.names.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def word_pieces(path: str) -> WordPieces:
    """One encoder for each vocabulary and Python process."""
    return WordPieces(path)


def encoded(docs: DataFrame, vocabulary: str, decode: bool = False) -> DataFrame:
    """``docs`` with ``piece_ids``, the tokens of the whole text, in place of ``text``;
    with ``decode`` also ``decoded``, the text that they stand for.

    Null and empty texts have no tokens; repeated rows are encoded alike; no rows
    give none. Columns of these two names are replaced.
    """

    def work(texts):
        pieces = word_pieces(vocabulary)
        ids = [pieces.encode(t) for t in texts]
        return [id_lists(ids), *([pa.array(map(pieces.decode, ids), pa.string())] if decode else [])]

    return in_place_of_text(docs, "piece_ids array<int>" + ", decoded string" * decode, work)


def piece_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: the tokens of each text
    and what they decode to, as digests that show any difference."""
    return encoded(docs.select("doc_id", "text"), vocabulary, decode=True).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("piece_ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def run_word_pieces(spark: SparkSession, folder: str) -> DataFrame:
    return piece_digests(read_table(spark, folder, "documents"),
                         os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
