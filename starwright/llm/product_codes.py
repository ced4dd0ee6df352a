"""Product quantization (Jégou, Douze and Schmid, 2011), trained with Lloyd's algorithm on bucketed data.

Each vector is split into subvectors (``parts``), and each subvector position has a codebook of centroids
(``entries``). Subvectors are grouped by an *owner key*: their position, assigned centroid and a salt.
They are stored in the shared scratch directory, hash-bucketed by that key, so a task can read all members
of its groups without a shuffle, even after executor loss. Each iteration computes partial sums per owner
key and combines them across salts to update the centroids. Only subvectors whose assignment changes are
shuffled; the rest are written back to the same bucket.

The salt identifies a range of consecutive input rows. Group size is therefore bounded regardless of table
size or duplicate vectors, and each range has at most one serialized block per centroid, whatever the
total row count.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.cells import column, columns
from starwright.llm.block_search import to_padded_matrix
from starwright.llm.integer_vectors import (
    MAX_EXACT_DOUBLE,
    has_no_nulls,
    compute_l2_norms,
    smallest_int_dtype,
)
from starwright.llm.tasks import (
    Batches,
    binary_array,
    byte_view,
    list_array,
    map_batches,
    map_column,
    offsets_to_parent_indices,
    run_offsets,
    store,
    exclude_names,
)
from starwright.sources.buckets import BucketSpec
from starwright.sources.files import read_text, write_text
from starwright.sources.scratch import remove_scratch_dir, create_scratch_dir
from starwright.sources.tables import SizedTable, table_path

log = logging.getLogger(__name__)

PARTS, ENTRIES, ROUNDS = 16, 64, 2
ROWS_PER_SALT = 16_384

_OWNER_KEY = ("position", "entry", "salt")
_BLOCK_SCHEMA = "position int, entry int, salt long, members binary"
_ASSIGNMENT_DTYPE = np.dtype(
    [("row", "<u2"), ("position", "<u2"), ("entry", "u1"), ("error", "<i8")]
)
_MAX_EXACT_NORM = (MAX_EXACT_DOUBLE / 16) ** 0.5
_SUBVECTOR_BATCH_SIZE = 16_384


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids, indexed by subvector position, centroid and dimension."""

    entries: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Codebooks:
        """Load codebooks written by :meth:`save`."""
        text = read_text(spark, path)
        if text is None:
            raise FileNotFoundError(f"there are no codebooks at {path}")
        payload = json.loads(text)
        return cls(np.array(payload["components"], np.int64).reshape(payload["shape"]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks to a single JSON file. Stored codes cannot be decoded without them."""
        payload = {
            "shape": self.entries.shape,
            "components": self.entries.ravel().tolist(),
        }
        write_text(spark, path, json.dumps(payload))

    def cut(self, vectors: pa.Array) -> np.ndarray:
        """Split vectors into subvectors indexed by position, row and dimension, zero-padding short vectors."""
        num_positions, _, subvector_dim = self.entries.shape
        padded = to_padded_matrix(vectors, num_positions * subvector_dim)
        if padded.shape[1] > num_positions * subvector_dim:
            raise ValueError(
                f"a vector is longer than the {num_positions * subvector_dim} components of the codebooks"
            )
        return padded.reshape(len(vectors), num_positions, subvector_dim).swapaxes(0, 1)

    def nearest(self, positions: np.ndarray, parts: np.ndarray) -> np.ndarray:
        """Return each subvector's nearest centroid in its position's codebook, breaking ties by lower index."""
        centroid_ids = np.zeros(len(parts), np.uint8)
        for position in np.unique(positions):
            rows = np.flatnonzero(positions == position)
            for batch_rows in np.split(
                rows, range(_SUBVECTOR_BATCH_SIZE, len(rows), _SUBVECTOR_BATCH_SIZE)
            ):
                centroid_ids[batch_rows] = _find_nearest_centroids(
                    self.entries[position], parts[batch_rows]
                )
        return centroid_ids

    def errors(
        self, positions: np.ndarray, centroid_ids: np.ndarray, parts: np.ndarray
    ) -> np.ndarray:
        """Return each subvector's squared distance to its centroid. Raise ``OverflowError`` beyond 64 bits."""
        centroids = self.entries[positions, centroid_ids]
        has_large_norm = (
            np.maximum(compute_l2_norms(parts), compute_l2_norms(centroids))
            >= _MAX_EXACT_NORM
        )
        errors = np.square(parts - centroids).sum(axis=1)
        errors[has_large_norm] = np.square(
            parts[has_large_norm].astype(object) - centroids[has_large_norm]
        ).sum(axis=1)
        return errors


@dataclass(frozen=True)
class CompressedVectors:
    """The ``codes`` of all rows, their ``codebooks``, and the number of subvectors shuffled in each step."""

    codes: DataFrame
    codebooks: Codebooks
    moved_parts: Sequence[int]


def compress_vectors(
    vectors: DataFrame,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    id_column: str = "vec_id",
    vector: str = "weights",
    keep: Sequence[str] = ("vec_id",),
    start: Codebooks | None = None,
) -> CompressedVectors:
    """Train codebooks on all integer vectors and return each row's ``keep`` columns, ``code`` and ``error``.

    Centroids are initialized from the ``entries`` rows with the smallest ids, or from all rows if there are
    fewer. Null ids sort last, and ties are broken by vector. Each iteration assigns every subvector to its
    nearest centroid and updates each non-empty cluster's centroid to its mean, rounded down. A code has one
    byte per subvector, the index of its nearest final centroid. The error is the sum of the squared
    distances to those centroids.

    If ``start`` has centroids, training is warm-started from it and its shape overrides ``parts`` and
    ``entries``. Training stops early on convergence, when an iteration changes no centroid.

    Arithmetic is exact, and a quantization error that overflows 64 bits raises. Vectors that are null or
    contain a null are dropped. The rest, including empty ones, are zero-padded to the longest length,
    rounded up to a multiple of ``parts``. Duplicate rows are counted separately. An empty input produces no
    codes and no centroids. Output columns replace ``keep`` columns of the same name.
    """
    if not (0 < parts < 2**16 and 0 < entries <= 256 and rounds >= 0):
        raise ValueError(
            "there must be 1 to 65,535 parts, 1 to 256 entries, and no fewer than 0 rounds"
        )
    spark = vectors.sparkSession
    keep_columns = exclude_names(keep, ["code", "error"])
    training_results = []
    typed_df = vectors.select(
        column(id_column).alias("id"),
        column(vector).cast("array<long>").alias("vector"),
        F.struct(*columns(keep_columns), F.lit(0).alias("code")).alias("row"),
    )
    tagged_df = typed_df.filter(has_no_nulls(F.col("vector"))).withColumn(
        "tag", F.monotonically_increasing_id()
    )

    def train_and_encode() -> DataFrame:
        min_max_aggs = {
            "lowest": F.min(F.array_min("vector")),
            "highest": F.max(F.array_max("vector")),
        }
        rows = store(
            spark, lambda: tagged_df, longest=F.max(F.size("vector")), **min_max_aggs
        )
        codebooks = (
            start
            if start and start.entries.size
            else _init_codebooks(rows, parts, entries)
        )
        subvector_store = _SubvectorStore(rows, codebooks)
        for iteration in range(rounds):
            if iteration:
                subvector_store.migrate(codebooks)
            previous_codebooks = codebooks
            codebooks = subvector_store.means(codebooks)
            if np.array_equal(previous_codebooks.entries, codebooks.entries):
                break
        training_results.extend([codebooks, subvector_store.moved_parts])
        encoded_df = rows.df.select("tag", "row").join(
            subvector_store.codes(codebooks), "tag"
        )
        return encoded_df.select(
            *(F.col("row")[name].alias(name) for name in keep_columns), "code", "error"
        )

    return CompressedVectors(store(spark, train_and_encode).df, *training_results)


def encode_vectors(
    vectors: DataFrame,
    codebooks: Codebooks,
    vector: str = "weights",
    keep: Sequence[str] = ("vec_id",),
) -> DataFrame:
    """Return the ``keep`` columns and ``code`` of new vectors, which must not exceed the trained dimension."""

    def encode(values: pa.Array) -> Sequence:
        by_position = enumerate(codebooks.cut(values))
        centroid_ids = [
            codebooks.nearest(np.full(len(parts), position), parts)
            for position, parts in by_position
        ]
        return (_to_code_array(np.column_stack(centroid_ids)),)

    return map_column(
        vectors.filter(has_no_nulls(column(vector))),
        vector,
        encode,
        "code binary",
        keep,
    )


def decode_vectors(
    codes: DataFrame, codebooks: Codebooks, keep: Sequence[str] = ("vec_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the ``weights`` reconstructed from each row's ``code``."""
    num_positions, _, subvector_dim = codebooks.entries.shape

    def decode(values: pa.Array) -> Sequence:
        centroids = codebooks.entries[
            np.arange(num_positions), byte_view(values)[0].reshape(-1, num_positions)
        ]
        return (
            list_array(
                centroids.ravel(),
                np.arange(len(values) + 1) * num_positions * subvector_dim,
            ),
        )

    return map_column(
        codes.filter(F.isnotnull("code")), "code", decode, "weights array<long>", keep
    )


class _SubvectorStore:
    """All subvectors, stored in binary blocks and bucketed by owner key.

    Each member record holds a row offset within the salt's range and that row's subvector.
    """

    def __init__(self, rows: SizedTable, codebooks: Codebooks) -> None:
        self._spark = rows.df.sparkSession
        self._folder = None
        self.moved_parts = []
        num_positions, _, subvector_dim = codebooks.entries.shape
        component_dtype = smallest_int_dtype(
            rows.metrics["lowest"] or 0, rows.metrics["highest"] or 0
        )
        self._member = np.dtype(
            [("row", "<u2"), ("part", component_dtype, (subvector_dim,))]
        )
        total_bytes = rows.row_count * num_positions * self._member.itemsize
        self._buckets = BucketSpec.for_size(self._spark, _OWNER_KEY, total_bytes)
        assign_fn = partial(_assign_subvectors, codebooks, self._member)
        self._settle(
            map_batches(rows.df.select("tag", "vector"), assign_fn, _BLOCK_SCHEMA)
        )

    def means(self, codebooks: Codebooks) -> Codebooks:
        """Return new codebooks with each non-empty cluster's centroid set to its mean, rounded down."""
        schema = "position int, entry int, place int, members long, high long, low long"
        partial_sums_df = map_batches(
            self._by_owner(), partial(_sum_members, self._member), schema
        )
        sum_aggs = (
            F.sum(F.col(name).cast("decimal(38, 0)"))
            for name in ("members", "high", "low")
        )
        centroids = codebooks.entries.copy()
        for *index, count, high, low in (
            partial_sums_df.groupBy("position", "entry", "place")
            .agg(*sum_aggs)
            .collect()
        ):
            centroids[tuple(index)] = ((int(high) << 32) + int(low)) // int(count)
        return Codebooks(centroids)

    def migrate(self, codebooks: Codebooks) -> None:
        """Shuffle the subvectors whose nearest centroid has changed to their new buckets."""
        reassigned_df, unchanged_df = (
            map_batches(
                self._by_owner(),
                partial(_reassign_subvectors, codebooks, self._member, moves),
                _BLOCK_SCHEMA,
            )
            for moves in (True, False)
        )
        self._settle(reassigned_df, unchanged_df)

    def codes(self, codebooks: Codebooks) -> DataFrame:
        """Return each row's ``tag``, ``code`` and ``error``.

        Subvectors are quantized within their buckets, so only the assignments are shuffled.
        """
        quantize_fn = partial(_compute_quantization_errors, codebooks, self._member)
        assignments_df = map_batches(
            self._by_owner(), quantize_fn, "salt long, members binary"
        )
        by_salt_df = assignments_df.groupBy("salt").agg(
            F.collect_list("members").alias("members")
        )
        assemble_fn = partial(_assemble_codes, len(codebooks.entries))
        return map_batches(by_salt_df, assemble_fn, "tag long, code binary, error long")

    def _by_owner(self) -> DataFrame:
        return self._parcels.groupBy(*_OWNER_KEY).agg(
            F.collect_list("members").alias("members")
        )

    def _settle(
        self, reassigned_df: DataFrame, unchanged_df: DataFrame | None = None
    ) -> None:
        num_moved = F.octet_length("members") / self._member.itemsize
        blocks_df = self._buckets.deal(reassigned_df).withColumn(
            "moved", num_moved.cast("long")
        )
        if unchanged_df is not None:
            blocks_df = blocks_df.unionByName(unchanged_df, allowMissingColumns=True)
        previous_dir, self._folder = self._folder, create_scratch_dir(self._spark)
        self._buckets.write(blocks_df, table_path(self._folder, "parcels"))
        remove_scratch_dir(previous_dir)
        self._parcels = self._buckets.read(
            self._spark, table_path(self._folder, "parcels"), blocks_df.schema
        )
        self.moved_parts.append(self._parcels.agg(F.sum("moved")).first()[0] or 0)
        log.info("%d parts moved to new owners", self.moved_parts[-1])


def _init_codebooks(rows: SizedTable, parts: int, num_centroids: int) -> Codebooks:
    seeds = (
        rows.df.orderBy(F.asc_nulls_last("id"), "vector")
        .limit(num_centroids)
        .select("vector")
        .toArrow()[0]
    )
    subvector_dim = max(-(-(rows.metrics["longest"] or 0) // parts), 1)
    return Codebooks(
        Codebooks(np.zeros((parts, 0, subvector_dim), np.int64))
        .cut(seeds)
        .astype(np.int64)
    )


def _find_nearest_centroids(centroids: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Return the index of each subvector's nearest centroid.

    Double precision is exact when both the subvector and its nearest centroid have small norms. The
    remaining rows are recomputed with arbitrary-precision integers.
    """
    nearest = (
        np.square(centroids.astype(float)).sum(axis=1) - parts @ (2.0 * centroids.T)
    ).argmin(axis=1)
    for row in np.flatnonzero(
        np.maximum(compute_l2_norms(parts), compute_l2_norms(centroids)[nearest])
        >= _MAX_EXACT_NORM
    ):
        nearest[row] = (
            np.square(centroids.astype(object) - parts[row].astype(object))
            .sum(axis=1)
            .argmin()
        )
    return nearest


def _to_code_array(codes: np.ndarray) -> pa.Array:
    return binary_array(codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1])


def _serialize_blocks(
    positions: np.ndarray,
    centroid_ids: np.ndarray,
    salts: np.ndarray,
    members: np.ndarray,
) -> Sequence:
    """Serialize member records into one binary block per owner key."""
    order = np.lexsort((centroid_ids, positions, salts))
    keys = [key[order] for key in (positions, centroid_ids, salts)]
    offsets = np.unique(np.concatenate([run_offsets(key) for key in keys]))
    blocks = binary_array(members[order].view(np.uint8), offsets * members.itemsize)
    return *(key[offsets[:-1]] for key in keys), blocks


def _deserialize_blocks(
    batch: pa.RecordBatch, kind: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened records from each row's list of blocks, and each row's offset into them."""
    data, block_offsets = byte_view(batch["members"].flatten())
    list_offsets = batch["members"].offsets.to_numpy()
    return (
        data.view(kind),
        block_offsets[list_offsets - list_offsets[0]] // kind.itemsize,
    )


def _expand_owner_keys(batch: pa.RecordBatch, offsets: np.ndarray) -> list[np.ndarray]:
    return [np.repeat(batch[name].to_numpy(), np.diff(offsets)) for name in _OWNER_KEY]


def _assign_subvectors(
    codebooks: Codebooks, kind: np.dtype, batches: Batches
) -> Iterator[Sequence]:
    for batch in batches:
        salts, row_offsets = np.divmod(batch["tag"].to_numpy(), ROWS_PER_SALT)
        for position, subvectors in enumerate(codebooks.cut(batch["vector"])):
            members = np.empty(len(row_offsets), kind)
            positions = np.full(len(row_offsets), position)
            members["row"], members["part"] = row_offsets, subvectors
            yield _serialize_blocks(
                positions, codebooks.nearest(positions, subvectors), salts, members
            )


def _sum_members(kind: np.dtype, batches: Batches) -> Iterator[Sequence]:
    """Yield partial sums per owner key, summing the high and low 32 bits separately to avoid overflow."""
    for batch in batches:
        members, offsets = _deserialize_blocks(batch, kind)
        subvectors = members["part"].astype(np.int64)
        group_idx, dim_idx = np.divmod(
            np.arange(len(batch) * subvectors.shape[1]), subvectors.shape[1]
        )
        high_low_sums = (
            np.add.reduceat(bits, offsets[:-1]).ravel()
            for bits in (subvectors >> 32, subvectors & 0xFFFFFFFF)
        )
        positions, centroid_ids = (
            batch[name].take(group_idx) for name in ("position", "entry")
        )
        yield positions, centroid_ids, dim_idx, np.diff(offsets)[
            group_idx
        ], *high_low_sums


def _reassign_subvectors(
    codebooks: Codebooks, kind: np.dtype, moves: bool, batches: Batches
) -> Iterator[Sequence]:
    for batch in batches:
        members, offsets = _deserialize_blocks(batch, kind)
        positions, centroid_ids, salts = _expand_owner_keys(batch, offsets)
        nearest = codebooks.nearest(positions, members["part"])
        if (mask := (nearest != centroid_ids) == moves).any():
            yield _serialize_blocks(
                positions[mask], nearest[mask], salts[mask], members[mask]
            )


def _compute_quantization_errors(
    codebooks: Codebooks, kind: np.dtype, batches: Batches
) -> Iterator[Sequence]:
    for batch in batches:
        members, offsets = _deserialize_blocks(batch, kind)
        positions = _expand_owner_keys(batch, offsets)[0]
        assignments = np.empty(len(members), _ASSIGNMENT_DTYPE)
        assignments["row"], assignments["position"] = members["row"], positions
        assignments["entry"] = codebooks.nearest(positions, members["part"])
        assignments["error"] = codebooks.errors(
            positions, assignments["entry"], members["part"]
        )
        yield batch["salt"], binary_array(
            assignments.view(np.uint8), offsets * _ASSIGNMENT_DTYPE.itemsize
        )


def _assemble_codes(parts: int, batches: Batches) -> Iterator[Sequence]:
    for batch in batches:
        assignments, offsets = _deserialize_blocks(batch, _ASSIGNMENT_DTYPE)
        tags = (
            batch["salt"].to_numpy()[offsets_to_parent_indices(offsets)] * ROWS_PER_SALT
            + assignments["row"]
        )
        order = np.lexsort((assignments["position"], tags)).reshape(-1, parts)
        errors = assignments["error"][order]
        may_overflow = errors.max() >= 2**63 // parts
        total_errors = errors.sum(
            axis=1, dtype=object if may_overflow else None
        ).astype(np.int64)
        yield tags[order[:, 0]], _to_code_array(
            assignments["entry"][order]
        ), total_errors
