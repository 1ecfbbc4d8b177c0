"""Helpers for operators that turn whole texts into tokens."""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

ROWS_AT_ONCE = 256


class Splitter:
    """Finds all matches of a pattern with Unicode classes.

    Texts without characters beyond U+00FF are matched by Python's own matcher,
    which has no such classes but is twice as fast once they are spelled out.
    """

    def __init__(self, pattern: str):
        self.every = regex.compile(pattern)
        for name in (r"\p{L}", r"\p{N}", r"\s", r"\S"):
            members = "".join(f"\\x{c:02x}" for c in range(256) if regex.match(name, chr(c)))
            pattern = re.sub(rf"(\[[^\]]*){re.escape(name)}", lambda m: m[1] + members, pattern)
            pattern = pattern.replace(name, f"[{members}]")
        self.latin = re.compile(pattern)

    def __call__(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.every.findall(text)
        return self.latin.findall(text)


def id_lists(each: list[np.ndarray]) -> pa.Array:
    """An Arrow column of lists of token ids."""
    ends = pa.array([0, *accumulate(map(len, each))], pa.int32())
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*each, np.empty(0, np.int32)]), pa.int32()))


def in_place_of_text(docs: DataFrame, columns: str, work: Callable[[list], list[pa.Array]]) -> DataFrame:
    """``docs`` with ``columns``, which ``work`` makes from a list of texts, in place of
    ``text`` and of any columns of the same names.

    Texts are worked on a few hundred at a time, so memory does not grow with
    the size of the batches that Spark sends.
    """
    new = StructType.fromDDL(columns)
    others = [f for f in docs.schema if f.name != "text" and f.name not in new.names]
    names = [f.name for f in others] + new.names

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                some = batch.slice(at, ROWS_AT_ONCE)
                made = work(some.column(len(others)).to_pylist())
                yield pa.RecordBatch.from_arrays([*some.columns[:len(others)], *made], names)

    return docs.select(*[f.name for f in others], "text").mapInArrow(run, StructType([*others, *new]))
