"""Keyed tables: versions, upserts, keep-minimum merges and replays."""

import os

from tarmac.sources.sinks import (
    committed_versions,
    read_keyed,
    seed_keyed,
    upsert_by_key,
    upsert_keep_min,
    upsert_ranked_lists,
    write_changes,
    write_csv_snapshot,
)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_upsert_replaces_by_key_and_never_deletes(spark, scratch):
    table = os.path.join(scratch, "t")
    upsert_by_key(spark.createDataFrame([("a", 1.0), ("b", 2.0)], "trip string, v double"), table, ["trip"])
    new = spark.createDataFrame([("b", 5.0), ("c", 3.0)], "trip string, v double")
    upsert_by_key(new, table, ["trip"])
    upsert_by_key(new, table, ["trip"])  # a replayed batch changes nothing
    assert rows(read_keyed(spark, table), "trip", "v") == [("a", 1.0), ("b", 5.0), ("c", 3.0)]
    assert committed_versions(spark, table) == [1, 2, 3]


def test_uncommitted_version_is_ignored(spark, scratch):
    table = os.path.join(scratch, "t")
    upsert_by_key(spark.createDataFrame([("a", 1.0)], "trip string, v double"), table, ["trip"])
    os.makedirs(os.path.join(table, "v=00000002"))  # a write that never committed
    assert committed_versions(spark, table) == [1]
    assert rows(read_keyed(spark, table), "trip", "v") == [("a", 1.0)]


def test_finding_the_newest_version_takes_as_many_calls_for_any_number(spark, scratch, monkeypatch):
    df = spark.createDataFrame([("a", 1.0)], "trip string, v double")
    client = spark.sparkContext._gateway._gateway_client
    send, sent = client.send_command, []
    monkeypatch.setattr(client, "send_command", lambda *a, **k: (sent.append(1), send(*a, **k))[1])

    def calls(versions):
        for n in range(1, versions + 1):
            os.makedirs(os.path.join(scratch, str(versions), f"v={n:08d}"))
            open(os.path.join(scratch, str(versions), f"v={n:08d}", "_SUCCESS"), "w").close()
        before = len(sent)
        assert seed_keyed(df, os.path.join(scratch, str(versions))) is None
        return len(sent) - before

    calls(1)
    assert calls(100) < calls(2) + 20


def test_keep_min_against_prior_rows(spark, scratch):
    table = os.path.join(scratch, "trips")
    schema = "trip string, total_delay bigint, carrier1 string"
    prior = spark.createDataFrame([("x", 10, "P"), ("y", 5, "P"), ("z", 7, "P")], schema)
    seed_keyed(prior, table, prior="prior")
    assert seed_keyed(prior, table, prior="prior") is None  # seeds only once
    # x: strictly better replaces; y: equal keeps the stored row; w: new key.
    upsert_keep_min(spark.createDataFrame([("x", 9, "N"), ("y", 5, "N"), ("w", 1, "N")], schema),
                    table, ["trip"], "total_delay")
    # A worse trip arriving later never replaces a better stored one.
    upsert_keep_min(spark.createDataFrame([("z", 8, "N")], schema), table, ["trip"], "total_delay")
    got = rows(read_keyed(spark, table).drop("prior"), "trip", "total_delay", "carrier1")
    assert got == [("w", 1, "N"), ("x", 9, "N"), ("y", 5, "P"), ("z", 7, "P")]


def test_keep_min_takes_newest_best_of_this_job(spark, scratch):
    table = os.path.join(scratch, "trips")
    schema = "trip string, total_delay bigint, carrier1 string"
    upsert_keep_min(spark.createDataFrame([("x", 5, "B")], schema), table, ["trip"], "total_delay")
    # With more input the best row for x keeps its total but wins a tie-break.
    upsert_keep_min(spark.createDataFrame([("x", 5, "A")], schema), table, ["trip"], "total_delay")
    assert rows(read_keyed(spark, table), "trip", "carrier1") == [("x", "A")]


def test_csv_snapshot_keeps_spaces(spark, scratch):
    path = os.path.join(scratch, "snap")
    write_csv_snapshot(spark.createDataFrame([(" A1", 1), ("B2 ", 2)], "airport string, n bigint"), path)
    back = spark.read.schema("airport string, n bigint").option("header", True).csv(path)
    assert rows(back, "airport", "n") == [(" A1", 1), ("B2 ", 2)]


def test_ranked_lists_hold_items_in_rank_order(spark, scratch):
    table = os.path.join(scratch, "lists")
    ranked = spark.createDataFrame(
        [("AAA", 2, "UA"), ("AAA", 1, "DL"), ("AAA", 3, "AA"), ("BBB", 1, "WN")],
        "airport string, rank int, carrier string")
    upsert_ranked_lists(ranked, table, "airport", "carrier", "top_carriers")
    upsert_ranked_lists(spark.createDataFrame([("BBB", 1, "B6")], "airport string, rank int, carrier string"),
                        table, "airport", "carrier", "top_carriers")
    got = {r.airport: list(r.top_carriers) for r in read_keyed(spark, table).collect()}
    assert got == {"AAA": ["DL", "UA", "AA"], "BBB": ["B6"]}


def test_changes_are_written_alone_and_read_with_the_rest(spark, scratch):
    table, schema = f"{scratch}/table", "a string, b string, n int"
    rows = lambda *values: spark.createDataFrame(list(values), schema)
    read = lambda: {tuple(r) for r in read_keyed(spark, table).collect()}
    write_changes(rows(("x", None, 1), ("y", "q", 2)), table, ["a", "b"])
    write_changes(rows(("x", None, 3)), table, ["a", "b"])
    assert read() == {("x", None, 3), ("y", "q", 2)}
    assert spark.read.parquet(f"{table}/changes/v=00000002").count() == 1
    upsert_by_key(rows(("y", "q", 4), ("z", "q", 5)), table, ["a", "b"])
    assert read() == {("x", None, 3), ("y", "q", 4), ("z", "q", 5)}
    write_changes(rows(("z", "q", None)), table, ["a", "b"])
    assert read() == {("x", None, 3), ("y", "q", 4), ("z", "q", None)}
