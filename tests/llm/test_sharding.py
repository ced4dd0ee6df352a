"""Shards are balanced by size, and linked documents are co-located unless their shard is full."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from starwright.llm import queries
from starwright.llm.sharding import assign_balanced_shards, shard_documents
from starwright.sources.tables import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, random_text
from tests.support import make_df, sort_rows, collect_rows, fetch_sql_rows


def check_shard_sizes(rows):
    """Assert that each shard's slots are contiguous from 0, and return the shard sizes in bytes."""
    slots, sizes = defaultdict(list), Counter()
    for row in rows:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


def test_edge_case_rows_are_assigned_exactly_once(spark):
    df = make_documents(spark, EDGE_CASE_ROWS).selectExpr(
        "*", "1 AS shard", "2 AS node"
    )
    sharded_df = shard_documents(df, 3, keep=df.columns)
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "node",
        "size",
        "shard",
        "slot",
        "cut_links",
    ]
    expected = [
        (doc_id, text, len((text or "").encode()) + 8)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_rows(sharded_df.select("doc_id", "text", "size")) == sort_rows(
        expected
    )
    assert check_shard_sizes(sharded_df.collect()).keys() <= {0, 1, 2}


def test_oversized_group_is_split_and_small_groups_are_colocated(
    spark, nothing_is_small
):
    rows = [(n, random_text(0, 20)) for n in range(400)]
    rows += [(1000 + n, random_text(1 + n // 3, 20)) for n in range(120)]
    rows += [(2000 + n, random_text(1000 + n, 5 + n % 30)) for n in range(680)]
    edges_df = make_df(
        spark, [(2000, 2001), (2002, 2001), (2003, -1), (None, 2004)], "a long, b long"
    )
    assignments = shard_documents(make_documents(spark, rows), 8, edges_df).collect()
    sizes = check_shard_sizes(assignments)
    assert (
        len(assignments) == 1200
        and len(sizes) == 8
        and max(sizes.values()) < 1.04 * min(sizes.values())
    )
    shard_by_doc = {row.doc_id: row.shard for row in assignments}
    assert all(
        len({shard_by_doc[first_id + n] for n in range(3)}) == 1
        for first_id in [*range(1000, 1120, 3), 2000]
    )


def test_label_propagation_finds_communities_within_shard_capacity(spark):
    rng = random.Random(1)
    edges = [
        (node, node // 20 * 20 + rng.randrange(20))
        for node in range(800)
        for _ in range(6)
    ]
    nodes_df = materialize(spark.range(800).selectExpr("id AS node", "10L AS size")).df
    result = assign_balanced_shards(
        nodes_df, make_df(spark, edges, "a long, b long"), 4, slack=0.05, most_passes=10
    )
    shard_by_node = {node: shard for node, _, shard, _ in collect_rows(result.df)}
    assert (
        len(shard_by_node) == 800
        and max(Counter(shard_by_node.values()).values()) <= 210
    )
    assert sum(shard_by_node[a] != shard_by_node[b] for a, b in edges) < 0.2 * len(
        edges
    )


def test_finds_and_reports_minimum_balanced_cut_on_small_graph(spark, caplog):
    def count_cut_edges(shard_nodes):
        return sum((a in shard_nodes) != (b in shard_nodes) for a, b in edges)

    edges = [*combinations(range(6), 2), *combinations(range(6, 12), 2), (0, 6), (1, 9)]
    nodes_df = materialize(spark.range(12).selectExpr("id AS node", "10L AS size")).df
    for max_passes in (0, 20):
        caplog.clear()
        assignments = assign_balanced_shards(
            nodes_df, make_df(spark, edges, "a long, b long"), 2, 0.2, max_passes
        ).df.collect()
        cut_size = count_cut_edges({row.node for row in assignments if row.shard})
        assert sum(row.cut_links for row in assignments) == 2 * cut_size
        assert ("still moving" in caplog.text) == (max_passes == 0)
    assert cut_size == min(
        count_cut_edges(set(side))
        for size in (5, 6)
        for side in combinations(range(12), size)
    )


def test_duplicates_are_colocated_in_balanced_shards_regardless_of_input_partitioning(
    spark,
):
    rng = random.Random(2)
    texts = [random_text(n, int(rng.lognormvariate(3, 1.2)) + 1) for n in range(1500)]
    rows = list(enumerate(3 * texts))
    assignments, reversed_assignments = (
        shard_documents(make_documents(spark, rows[::step], 3 + step), 6).collect()
        for step in (1, -1)
    )
    sizes = check_shard_sizes(assignments).values()
    assert sorted(assignments) == sorted(reversed_assignments) and max(
        sizes
    ) < 1.02 * min(sizes)
    assert len({(rows[row.doc_id][1], row.shard) for row in assignments}) == len(
        set(texts)
    )


def test_groups_are_split_to_respect_shard_capacity(spark):
    assignments = shard_documents(
        make_documents(spark, [(n, "abc"[n % 3] * 100) for n in range(60)]), 2
    ).collect()
    assert set(check_shard_sizes(assignments).values()) == {30 * 108}
    assert len({(row.doc_id % 3, row.shard) for row in assignments}) == 4


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert shard_documents(make_documents(spark, []), 24).isEmpty()
    with pytest.raises(ValueError, match="at least one shard"):
        shard_documents(make_documents(spark, []), 0)


def test_sharding_job_colocates_duplicates_in_balanced_shards(spark, sample_dir):
    assignments = queries.document_shards(spark, sample_dir).collect()
    sizes = check_shard_sizes(assignments)
    assert sizes.keys() == set(range(24)) and max(sizes.values()) < 1.05 * min(
        sizes.values()
    )
    expected = fetch_sql_rows(
        sample_dir, "SELECT doc_id, strlen(text) + 8 FROM documents"
    )
    assert sort_rows((row.doc_id, row.size) for row in assignments) == sort_rows(
        expected
    )
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(
        {row.text_crc32 for row in assignments}
    )
