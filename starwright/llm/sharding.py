"""Partition documents into evenly sized shards, co-locating linked ones by balanced label propagation.

Each shard is a label. Documents with several links are seeded evenly, each reserving capacity for its
*followers* (documents linked only to it), and an initial join copies its label to them. In each later
pass, a join looks up the shards of every linked document's neighbours, and the document proposes a move
to the shard holding most of them. All moves are applied together so that full shards can swap documents,
then the lowest-gain moves are reverted until the size limits hold. Finally, unlinked documents are used
to balance the shards.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from heapq import heapreplace
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starwright.functions.cells import (
    column,
    columns,
    fingerprint,
    isin_integers,
    sum_or_zero,
)
from starwright.llm.tasks import store, exclude_names
from starwright.operators.lookup import lookup
from starwright.operators.numbering import with_dense_key, with_running_totals
from starwright.sources.tables import SizedTable

log = logging.getLogger(__name__)

ROW_OVERHEAD_BYTES = 8
CAPACITY_SLACK = 0.01
MAX_PASSES = 20

# Moves are approved in groups (the ``lot`` column). For each priority, the driver collects up to this many
# groups, or one per pair of shards if that is more.
_MAX_MOVE_GROUPS = 100_000


@dataclass(frozen=True)
class _ShardLimits:
    """Shard size limits: none may exceed ``most``, and ``filler`` bytes must cover all deficits below ``least``."""

    least: float
    most: float
    filler: int

    def lack(self, loads: np.ndarray) -> np.ndarray:
        return np.maximum(self.least - loads, 0)


def shard_documents(
    documents: DataFrame,
    num_shards: int,
    links: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
    slack: float = CAPACITY_SLACK,
    most_passes: int = MAX_PASSES,
) -> DataFrame:
    """Assign each row to a shard; return the ``keep`` columns, ``size``, ``shard``, ``slot`` and ``cut_links``.

    ``size`` is the text's UTF-8 byte length plus 8. Shard sizes are balanced to within about ``slack``, as
    far as document sizes allow: a document larger than a shard gets its own shard. Slots are contiguous
    from 0. Duplicate texts are linked, as are the ids ``a`` and ``b`` in each row of ``links``. A group of
    duplicates is split only if it fits in no shard. ``cut_links`` counts a row's links to other shards.
    The total is logged, with a warning if propagation stopped at ``most_passes``.

    Ties are broken by a hash of id and text, so the result does not depend on input partitioning or order.
    Rows with null or duplicate ids are still assigned individually; a link to a duplicate id applies to
    one of its rows. Null texts have size 8 and never count as duplicates. Links to unknown ids are ignored,
    and empty input returns no rows. Output columns replace ``keep`` columns of the same name.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = documents.sparkSession
    output_columns = ["size", "shard", "slot", "cut_links"]
    tagged = documents.select(
        F.monotonically_increasing_id().alias("tag"),
        (
            F.coalesce(F.octet_length(column(text_column)), F.lit(0)).cast("long")
            + ROW_OVERHEAD_BYTES
        ).alias("size"),
        column(id_column).alias("id"),
        F.unhex(F.sha2(column(text_column), 256)).alias("digest"),
        F.struct(
            *columns(exclude_names(keep, output_columns)), F.lit(0).alias("size")
        ).alias("row"),
    )

    def build_assignments() -> DataFrame:
        sort_keys = [fingerprint(["id", "digest"]), "tag"]
        rows = store(
            spark,
            lambda: with_dense_key(store(spark, lambda: tagged), "node", sort_keys),
        )
        all_links = _build_duplicate_text_edges(rows.df)
        if links is not None:
            all_links = all_links.unionByName(_build_node_edges(rows.df, links))
        assignments = assign_balanced_shards(
            rows.df.select("node", "size"), all_links, num_shards, slack, most_passes
        )
        with_slots = _with_slots(assignments, num_shards).join(
            rows.df.select("node", "row"), "node"
        )
        passthrough_columns = [
            F.col("row")[name].alias(name)
            for name in rows.df.schema["row"].dataType.names[:-1]
        ]
        return with_slots.select(*passthrough_columns, *output_columns)

    return store(spark, build_assignments).df


def assign_balanced_shards(
    nodes: DataFrame,
    links: DataFrame,
    num_shards: int,
    slack: float = CAPACITY_SLACK,
    most_passes: int = MAX_PASSES,
) -> SizedTable:
    """Partition a graph into balanced shards; return ``node``, ``size``, ``shard`` and ``cut_links``.

    ``nodes`` must be materialized and distinct, and ``links`` must have the columns ``a`` and ``b``.

    No move takes a shard further than ``slack`` from the mean size. Nodes heavier than the slack are seeded
    individually; there are at most ``2 * num_shards / slack`` of them. Propagation stops when no node can
    gain, after two consecutive passes without a move, or after ``most_passes``. Every node is assigned.
    """
    if not 0 < slack < 1:
        raise ValueError("the slack must lie between 0 and 1")
    spark = nodes.sparkSession
    total_size = nodes.agg(sum_or_zero("size")).first()[0]
    min_load, max_load = (
        (1 + deviation) * total_size / num_shards for deviation in (-slack, slack)
    )
    both_directions = F.expr(
        "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
    )
    edges = store(
        spark, lambda: links.filter("a != b").select(both_directions).distinct()
    ).df
    weighted_nodes = store(spark, partial(_with_followers, nodes, edges, max_load))

    heavy_nodes = weighted_nodes.df.filter(
        F.col("weight") > slack * total_size / num_shards
    ).collect()
    shard_by_node, loads, split_leaders = _assign_heavy_nodes(
        heavy_nodes, num_shards, max_load
    )
    seeded = weighted_nodes.derive(
        _with_heavy_shards(weighted_nodes.df, shard_by_node, split_leaders)
    )
    needs_shard = F.isnull("shard") & F.isnull("leader")
    light_nodes, loads = _fill_shards(
        seeded, needs_shard & (F.col("degree") > 0), loads
    )
    linked = store(spark, partial(_assign_follower_shards, seeded, light_nodes))
    linked, loads = _propagate_labels(
        linked,
        edges,
        loads,
        _ShardLimits(min_load, max_load, total_size - sum(loads)),
        most_passes,
    )

    with_cut_links = store(
        spark, partial(_with_cut_links, linked, edges), cut=sum_or_zero("cut_links")
    )
    log.info("%d links are cut", with_cut_links.metrics["cut"] // 2)
    isolated_nodes, _ = _fill_shards(
        seeded, needs_shard & (F.col("degree") == 0), loads
    )
    unlinked = isolated_nodes.df.withColumn("cut_links", F.lit(0)).select(
        *with_cut_links.df.columns
    )
    return weighted_nodes.derive(with_cut_links.df.unionByName(unlinked))


def _with_followers(nodes: DataFrame, edges: DataFrame, capacity: float) -> DataFrame:
    """Add each node's ``degree``, ``leader`` (if it is a follower) and ``weight`` (size including followers).

    A node has followers only if they all fit in one shard with it.
    """
    spark = nodes.sparkSession
    degrees = edges.groupBy("node").agg(
        F.count("*").alias("degree"), F.min("other").alias("other")
    )
    sole_neighbour = F.when(F.col("degree") == 1, F.col("other")).alias("leader")
    joined = nodes.join(degrees, "node", "left").select(
        "node", "size", "degree", sole_neighbour
    )
    with_degrees = store(spark, lambda: joined.fillna(0, "degree")).df
    follower_sizes = with_degrees.groupBy(F.col("leader").alias("node")).agg(
        F.sum("size").alias("led")
    )
    can_lead = F.isnull("leader") | (F.col("node") < F.col("leader"))
    eligible = with_degrees.join(follower_sizes, "node").filter(
        can_lead & (F.col("size") + F.col("led") <= capacity)
    )
    leaders = store(spark, lambda: eligible.select("node", "led"))
    with_leaders = lookup(with_degrees, leaders, {"leader": "node"}, "left")
    with_leaders = with_leaders.withColumn(
        "leader", F.when(F.isnotnull("led"), F.col("leader"))
    ).drop("led")
    with_follower_sizes = lookup(
        with_leaders, leaders, "node", "left", keys_from=with_degrees
    )
    return with_follower_sizes.withColumn(
        "weight", F.col("size") + F.coalesce("led", F.lit(0))
    ).drop("led")


def _assign_heavy_nodes(
    heavy_nodes: list[Row], num_shards: int, capacity: float
) -> tuple[dict[int, int], list[int], set[int]]:
    """Greedily assign nodes, heaviest first, to the least loaded shard.

    If a leader and its followers fit in no shard, the group is split and its nodes are assigned individually.
    Return the shard of each node, the shard loads and the leaders of split groups.
    """
    split_leaders: set[int] = set()
    while True:
        load_heap, shard_by_node, oversized = (
            [(0, shard) for shard in range(num_shards)],
            {},
            set(),
        )
        non_followers = (
            row
            for row in heavy_nodes
            if row.leader is None or row.leader in split_leaders
        )
        weighted = (
            (row.size if row.node in split_leaders else row.weight, row.size, row.node)
            for row in non_followers
        )
        for weight, size, node in sorted(weighted, reverse=True):
            load, shard = load_heap[0]
            if weight > size and load + weight > capacity:
                oversized.add(node)
            else:
                shard_by_node[node] = shard
                heapreplace(load_heap, (load + weight, shard))
        if not oversized:
            return (
                shard_by_node,
                [load for load, _ in sorted(load_heap, key=lambda entry: entry[1])],
                split_leaders,
            )
        split_leaders |= oversized


def _with_heavy_shards(
    nodes: DataFrame, shard_by_node: dict[int, int], split_leaders: set[int]
) -> DataFrame:
    assignments = pa.table(
        {
            "node": pa.array(shard_by_node, pa.int64()),
            "shard": pa.array(shard_by_node.values(), pa.int32()),
        }
    )
    return nodes.join(
        F.broadcast(nodes.sparkSession.createDataFrame(assignments)), "node", "left"
    ).withColumns(
        {
            "leader": F.when(~isin_integers("leader", split_leaders), F.col("leader")),
            "weight": F.when(
                isin_integers("node", split_leaders), F.col("size")
            ).otherwise(F.col("weight")),
        }
    )


def _assign_follower_shards(nodes: SizedTable, poured: SizedTable) -> DataFrame:
    seeds = nodes.df.filter(F.isnotnull("shard")).unionByName(poured.df)
    followers = nodes.df.filter(F.isnotnull("leader")).drop("shard")
    assigned_followers = lookup(
        followers, nodes.derive(seeds.select("node", "shard")), {"leader": "node"}
    )
    return seeds.unionByName(assigned_followers).select(
        "node", "size", "degree", "shard"
    )


def _with_cut_links(placed: SizedTable, edges: DataFrame) -> DataFrame:
    neighbours = placed.derive(placed.df.select(F.col("node").alias("other"), "shard"))
    neighbour_counts = (
        lookup(edges, neighbours, "other").groupBy("node", "shard").count()
    )
    cut_links = F.col("degree") - F.coalesce("count", F.lit(0))
    return placed.df.join(neighbour_counts, ["node", "shard"], "left").select(
        "node", "size", "shard", cut_links.alias("cut_links")
    )


def _build_duplicate_text_edges(rows: DataFrame) -> DataFrame:
    """Link each duplicate text to its first occurrence, giving n - 1 edges (plus a self-loop) per group of n."""
    groups = rows.groupBy("digest").agg(
        F.min("node").alias("b"), F.count("*").alias("copies")
    )
    canonical_nodes = store(
        rows.sparkSession, lambda: groups.filter("copies > 1").drop("copies")
    )
    return lookup(
        rows.select(F.col("node").alias("a"), "digest"), canonical_nodes, "digest"
    ).drop("digest")


def _build_node_edges(rows: DataFrame, links: DataFrame) -> DataFrame:
    node_by_id = store(
        rows.sparkSession, lambda: rows.groupBy("id").agg(F.min("node").alias("node"))
    )
    links = links.select("a", "b")
    for endpoint in "ab":
        links = (
            lookup(links, node_by_id, {endpoint: "id"})
            .withColumn(endpoint, F.col("node"))
            .drop("node")
        )
    return links


def _fill_shards(
    nodes: SizedTable, condition: Column, loads: list[int]
) -> tuple[SizedTable, list[int]]:
    """Assign the nodes matching ``condition`` in hash order, filling shards up to a common target load."""
    rows = nodes.df.filter(condition)
    total_weight = rows.agg(sum_or_zero("weight")).first()[0]
    target_load = min(
        (total_weight + prefix_sum) / n
        for n, prefix_sum in enumerate(accumulate(sorted(loads)), 1)
    )
    boundaries = list(accumulate(max(target_load - load, 0.0) for load in loads))[:-1]
    sort_keys = [F.xxhash64("node"), "node"]
    running_totals = with_running_totals(
        nodes.derive(rows), sort_keys, {"through": F.col("weight")}
    )
    midpoint, placed = F.col("through") - F.col(
        "weight"
    ) / 2, running_totals.withColumn("shard", F.lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        boundary = F.get(F.lit(boundaries), F.col("shard") + 2**bit - 1)
        placed = placed.withColumn(
            "shard", F.col("shard") + F.when(boundary <= midpoint, 2**bit).otherwise(0)
        )
    stored = store(rows.sparkSession, lambda: placed.drop("through"))
    added_loads = dict(stored.df.groupBy("shard").agg(F.sum("weight")).collect())
    return stored, [
        load + added_loads.get(shard, 0) for shard, load in enumerate(loads)
    ]


def _propagate_labels(
    placed: SizedTable,
    edges: DataFrame,
    loads: list[int],
    limits: _ShardLimits,
    most_passes: int,
) -> tuple[SizedTable, list[int]]:
    spark = edges.sparkSession
    idle_passes = 0
    stored = placed
    lots_per_pair = max(1, _MAX_MOVE_GROUPS // len(loads) ** 2)
    for pass_index in range(most_passes):
        build_proposals = partial(
            _propose_moves, placed, edges, pass_index, lots_per_pair
        )
        previous = stored
        stored = store(spark, build_proposals, gainers=F.count_if("could_gain"))
        previous.free()
        placed = stored.derive(stored.df.select("node", "size", "degree", "shard"))
        if not stored.metrics["gainers"]:
            break
        move_groups = (
            stored.df.filter("lot IS NOT NULL")
            .groupBy("lot")
            .agg(F.sum("size").alias("size"))
            .collect()
        )
        approved_groups, loads = _approve_moves(move_groups, loads, limits)
        idle_passes = 0 if approved_groups else idle_passes + 1
        if idle_passes == 2:
            break
        if approved_groups:
            placed = stored.derive(_apply_moves(stored.df, approved_groups))
    else:
        log.warning(
            "documents were still moving after %d passes; more might cut fewer links",
            most_passes,
        )
    return placed, loads


def _apply_moves(proposals: DataFrame, approved_groups: list[Row]) -> DataFrame:
    groups_table = pa.Table.from_pylist([group.asDict() for group in approved_groups])
    moves = proposals.sparkSession.createDataFrame(groups_table).select(
        F.struct(*groups_table.column_names)
        .cast(proposals.schema["lot"].dataType)
        .alias("lot"),
        F.col("target").cast("int"),
    )
    with_targets = proposals.join(F.broadcast(moves), "lot", "left")
    return with_targets.select(
        "node", "size", "degree", F.coalesce("target", "shard").alias("shard")
    )


def _propose_moves(
    placed: SizedTable, edges: DataFrame, number: int, lots_per_pair: int
) -> DataFrame:
    """Add each node's move group (``lot``, null if it proposes no move) and a ``could_gain`` flag.

    If both endpoints of an edge moved at once, they would swap shards forever. To prevent this, a node moves
    only towards a higher-ranked neighbour when the pass ``number`` is even, and a lower-ranked one when odd.
    """
    rank = F.struct("degree", F.xxhash64("node", F.lit(number // 2)).alias("draw"))
    neighbours = placed.df.select("node", "shard", rank).toDF("other", "target", "rank")
    votes = (
        lookup(edges, placed.derive(neighbours), "other")
        .groupBy("node", "target")
        .agg(F.count("*").alias("votes"), F.max("rank").alias("top"))
        .groupBy("node")
        .agg(F.collect_list(F.struct("votes", "top", "target")).alias("offers"))
    )
    current_shard_votes = F.get(
        F.filter("offers", lambda candidate: candidate["target"] == F.col("shard")), 0
    )["votes"]
    with_votes = placed.df.join(votes, "node", "left").withColumn(
        "home", F.coalesce(current_shard_votes, F.lit(0))
    )
    better_shards = F.filter(
        "offers", lambda candidate: candidate["votes"] > F.col("home")
    )
    best = F.array_max(
        F.filter(
            better_shards,
            lambda candidate: (candidate["top"] > rank) == F.lit(number % 2 == 0),
        )
    )
    move_group = F.struct(
        F.floor(F.log2(best["votes"] - F.col("home"))).cast("int").alias("gain"),
        F.floor(F.log2(best["top"]["degree"])).cast("int").alias("crowd"),
        F.col("shard").alias("source"),
        best["target"].alias("target"),
        F.pmod(F.xxhash64("node", F.lit(number)), F.lit(lots_per_pair))
        .cast("int")
        .alias("part"),
    )
    proposal_columns = {
        "lot": F.when(best.isNotNull(), move_group),
        "could_gain": F.size(better_shards) > 0,
    }
    return with_votes.withColumns(proposal_columns).select(
        *placed.df.columns, *proposal_columns
    )


def _approve_moves(
    move_groups: list[Row], initial_loads: list[int], limits: _ShardLimits
) -> tuple[list[Row], list[int]]:
    """Return the approved move groups and the resulting loads, without worsening any limit violation.

    All groups are applied first, then the lowest-gain ones are reverted for shards that violate a limit.
    For equal gains, moves towards a higher-degree neighbour are reverted first, so that a cluster too large
    for any shard does not keep small clusters split. Reverted groups are retried once at the end.
    """
    ranked = sorted(
        move_groups,
        key=lambda row: (-row.lot.gain, row.lot.crowd, row.lot.part, row.lot),
    )
    loads = np.array(initial_loads)
    is_applied = [False] * len(ranked)
    max_loads = np.maximum(loads, limits.most)
    initial_deficits = limits.lack(loads)
    incoming = defaultdict(list)
    outgoing = defaultdict(list)

    def toggle_move(number: int) -> None:
        is_applied[number], (group, size) = not is_applied[number], ranked[number]
        loads[group.target] += size if is_applied[number] else -size
        loads[group.source] -= size if is_applied[number] else -size

    def find_violating_moves() -> list[int] | None:
        if (loads > max_loads).any():
            return incoming[(loads - max_loads).argmax()]
        if limits.lack(loads).sum() > max(limits.filler, initial_deficits.sum()):
            return outgoing[(limits.lack(loads) - initial_deficits).argmax()]
        return None

    for index, (group, _) in enumerate(ranked):
        incoming[group.target].append(index)
        outgoing[group.source].append(index)
        toggle_move(index)
    while violating_moves := find_violating_moves():
        if is_applied[index := violating_moves.pop()]:
            toggle_move(index)
    for index in np.flatnonzero(np.logical_not(is_applied)):
        toggle_move(index)
        if find_violating_moves() is not None:
            toggle_move(index)
    return [
        row.lot for row, applied in zip(ranked, is_applied) if applied
    ], loads.tolist()


def _with_slots(assignments: SizedTable, num_shards: int) -> DataFrame:
    counts = dict(assignments.df.groupBy("shard").count().collect())
    offsets = accumulate(
        (counts.get(shard, 0) for shard in range(num_shards)), initial=0
    )
    numbered = with_dense_key(
        assignments, "slot", ["shard", F.xxhash64("node", "shard"), "node"]
    )
    shard_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[shard]"
    )
    return numbered.withColumn("slot", F.col("slot") - shard_offset)
