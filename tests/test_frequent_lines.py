"""Frequent lines: error bounds on any feed, across triggers, stops and replays."""

import os
import random
from collections import Counter

from tarmac.sources.readers import read_line_files
from tarmac.sources.sinks import read_version_before
from tarmac.streaming.frequent import add_lines, frequent_lines_job


def test_bounds_hold_on_a_feed_of_mostly_distinct_lines(spark, scratch):
    landing, counters = os.path.join(scratch, "lines"), os.path.join(scratch, "counters")
    os.makedirs(landing)
    rng, true, seen = random.Random(1), Counter(), []

    def run(checkpoint):
        frequent_lines_job(spark, landing, counters, os.path.join(scratch, checkpoint), share=0.05, error=0.01,
                           sink=lambda df, _: seen.append({r.value: r.n for r in df.collect()}),
                           trigger="available_now", max_files_per_trigger=1).awaitTermination()

    for step in range(4):
        lines = [f"only {step} {i}" for i in range(600)] + rng.choices(["a", "a ", "A", "é", "", "b"], [30, 9, 8, 7, 5, 1], k=400)
        rng.shuffle(lines)
        with open(os.path.join(landing, f"{step}.txt"), "w", encoding="utf-8") as f:
            f.write("".join(line + "\n" for line in lines))
        true.update(lines)
        run("checkpoint")
        total = true.total()
        assert {v for v, n in true.items() if n >= 0.05 * total} <= set(seen[-1])
        assert all(true[v] >= 0.04 * total and 0 <= true[v] - n <= 0.01 * total for v, n in seen[-1].items())
    # A trigger that is run again starts from the counters before it.
    now = {r.value: r.n for r in add_lines(read_version_before(spark, counters, 4), read_line_files(spark, landing).where(
        "source_file = '3.txt'"), 100).collect()}
    assert now == {r.value: r.n for r in read_version_before(spark, counters, 5).collect()}


def test_few_lines_are_counted_exactly(spark, scratch):
    landing, seen = os.path.join(scratch, "lines"), []
    os.makedirs(landing)
    for name, text in (("1.txt", "x\n\n\ny\n"), ("2.txt", "x\nx\n")):
        with open(os.path.join(landing, name), "w", encoding="utf-8") as f:
            f.write(text)
    frequent_lines_job(spark, landing, os.path.join(scratch, "counters"), os.path.join(scratch, "checkpoint"),
                       sink=lambda df, _: seen.append([tuple(r) for r in df.collect()]), trigger="available_now",
                       max_files_per_trigger=1).awaitTermination()
    assert seen[-1] == [("x", 3), ("", 2), ("y", 1)]
