"""Tests that the key index finds all previously loaded rows while keeping I/O low for small loads."""

import random

import pytest
from pyspark.sql import functions as F

from starwright.operators import key_index, repeats
from starwright.operators.key_index import KeyIndex
from starwright.operators.repeats import DuplicateLog
from starwright.sources.tables import measure
from starwright.sources.versions import write_version
from tests.support import (
    snapshot_files,
    make_df,
    collect_rows,
    stop,
    collect_stage_metrics,
)

NAN = float("nan")


def batches(spark, start, end, step=1):
    return spark.range(start, end, step).selectExpr(
        "id", "sha2(string(id), 256) AS title"
    )


def test_small_load_reads_and_writes_small_fraction_of_history(spark, root):
    log = DuplicateLog(spark, root, ("title",), "id")
    log.check(0, batches(spark, 0, 300_000))
    batch_df = batches(spark, 0, 600_000, 10_000).withColumn("id", -1 - F.col("id"))
    index_bytes = sum(
        len(data) for data, _ in snapshot_files(f"{root}/first_rows_index").values()
    )
    metrics = collect_stage_metrics(spark, lambda: log.check(1, batch_df))

    read_stats = log.readings().filter("load_no = 1").first()
    assert (
        read_stats.stored_rows,
        read_stats.fingerprints_read,
        read_stats.rows_read,
    ) == (300_000, 60 * 64, 30 * 64)
    # Allow for the load scanning its own 60 rows several times.
    assert (
        metrics.rows_read
        <= read_stats.fingerprints_read + read_stats.rows_read + 20 * 60
    )
    assert metrics.bytes_read < index_bytes / 10 and metrics.rows_written <= 10 * 60
    duplicates_df = log.outcomes().filter("load_no = 1 AND outcome = 'earlier_load'")[
        "first_id", "first_load_no"
    ]
    assert sorted(collect_rows(duplicates_df)) == [
        (first_id, 0) for first_id in range(0, 300_000, 10_000)
    ]


@pytest.mark.parametrize(
    ("step", "page_lookups", "most_files"),
    [(20_000, 1000, 3), (20_000, 0, 3), (100, 1000, 25), (7, 1000, 25)],
)
def test_every_search_strategy_finds_all_keys(
    spark, root, monkeypatch, step, page_lookups, most_files
):
    monkeypatch.setattr(key_index, "MOST_PAGE_LOOKUPS", page_lookups)
    write_version(batches(spark, 0, 50_000), root, "seen", 1)
    index = KeyIndex(spark, root, "seen", ("title",), file_rows=2_000)
    index.update([1])
    candidates, read_stats = index.search(measure(batches(spark, 0, 60_000, step)))
    ids = sorted(row_id for (row_id,) in collect_rows(candidates.df.select("id")))
    assert (
        set(range(0, 50_000, step)) <= set(ids)
        and len(set(ids)) == len(ids) < 50_000 / step + 1000
    )
    assert read_stats.files_read <= most_files <= read_stats.stored_files == 25


def test_compaction_bounds_run_count_and_write_amplification():
    rng = random.Random(1)
    runs = {"history": 10**6}
    loaded_rows = 0
    rewritten_rows = 0
    for load_no in range(20_000):
        new_rows, stored_rows = rng.randrange(1, 200), sum(runs.values())
        compacted_rows = sum(
            runs.pop(run) for run in key_index._select_runs_to_compact(runs, new_rows)
        )
        runs[str(load_no)], loaded_rows, rewritten_rows = (
            new_rows + compacted_rows,
            loaded_rows + new_rows,
            rewritten_rows + compacted_rows,
        )
        assert len(runs) <= 40 and compacted_rows <= stored_rows / 8
    assert rewritten_rows < 12 * loaded_rows


def test_outcomes_match_reference_with_compaction_and_hash_collisions(
    spark, root, monkeypatch
):
    monkeypatch.setattr(
        key_index, "fingerprint", lambda keys: F.xxhash64(F.isnull(keys[0]))
    )
    monkeypatch.setattr(key_index, "_RUNS_PER_MERGE", 2)
    rng = random.Random(3)
    log = DuplicateLog(spark, root, ("name", "size"), "id")
    first_seen_by_key = {}
    expected = []
    for load_no, row_count in enumerate([0, 5, 30, 0, 60]):
        names, sizes = [None, "", "a", "A", "a ", "é", "é"], [
            None,
            NAN,
            0.0,
            -0.0,
            1.0,
            2.0,
        ]
        rows = [(n, rng.choice(names), rng.choice(sizes)) for n in range(-row_count, 0)]
        log.check(
            load_no, make_df(spark, rows[::-1], "id long, name string, size double")
        )
        for row_id, name, size in rows:
            first_seen = first_seen_by_key.setdefault(
                (name, size if size == size else None), (row_id, load_no)
            )
            outcome = (
                "earlier_load"
                if first_seen[1] < load_no
                else "new" if first_seen[0] == row_id else "same_load"
            )
            expected.append((row_id, outcome, *first_seen, load_no))
    assert sorted(collect_rows(log.outcomes())) == sorted(expected)


def test_incomplete_load_is_ignored_and_stored_load_is_immutable(
    spark, root, monkeypatch
):
    def fail_on_outcomes_write(df, root, name, version):
        return (
            stop()
            if name == repeats.OUTCOMES
            else write_version(df, root, name, version)
        )

    log = DuplicateLog(spark, root, ("title",), "id")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(key_index, "commit", stop)
        log.check(1, batches(spark, 0, 2))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(repeats, "write_version", fail_on_outcomes_write)
        log.check(2, batches(spark, 2, 4))
    log.check(3, batches(spark, 1, 3))
    files_before = snapshot_files(root)
    log.check(3, batches(spark, 5, 9))
    assert snapshot_files(root) == files_before
    outcomes = collect_rows(log.outcomes()["load_no", "id", "outcome"])
    assert outcomes == [
        (1, 0, "new"),
        (1, 1, "new"),
        (3, 1, "earlier_load"),
        (3, 2, "new"),
    ]
    with pytest.raises(ValueError, match="cannot follow"):
        log.check(2, batches(spark, 2, 4))
