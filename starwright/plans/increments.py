"""Incremental load and upsert jobs that update stored tables without a full rebuild."""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.cells import nan_to_null
from starwright.operators.cleaning import (
    SOURCE_ROWS_COLUMN,
    drop_empty_rows,
    first_per_key,
)
from starwright.operators.growing_star import ARRIVAL_LOAD_COLUMN, GrowingStar
from starwright.operators.key_index import KeyIndex
from starwright.operators.numbering import with_dense_key
from starwright.operators.recode import translate_values
from starwright.operators.repeats import EARLIER_LOAD, DuplicateLog, match_history
from starwright.operators.schema import apply_schema
from starwright.operators.star import assign_surrogate_keys
from starwright.plans.inputs import (
    ACADEMIC_YEARS,
    BATCH_COLUMNS,
    STAGED_BATCH_SCHEMA,
    resolve_output_root,
    read_input,
    read_value_dictionary,
    academic_year_start,
)
from starwright.plans.staging import deduplicate_countries, append_country_groups
from starwright.plans.star import (
    COUNTRY_DIM,
    SPECIALIZATION_DIM,
    TRACEABLE_STAR,
    to_country_members,
)
from starwright.session import run_concurrently
from starwright.sources.scratch import scratch_scope
from starwright.sources.tables import SizedTable, materialize
from starwright.sources.versions import (
    read_snapshot,
    list_snapshot_versions,
    write_snapshot,
    write_version,
)

LOADED_BATCHES = "loaded_batches"
REVISED_COUNTRIES = "revised_countries"
CHECKED_DELIVERIES = 3
COUNTRY_LIST_LOAD = 3

# TRACEABLE_STAR with an extra fact column for the load in which the source record arrived.
REPLAYING_STAR = replace(
    TRACEABLE_STAR, fact_columns=(*TRACEABLE_STAR.fact_columns, ARRIVAL_LOAD_COLUMN)
)


class BatchLoader:
    """Load raw batches into an incremental star, writing one fact per batch once its country is known.

    If given, ``countries`` and the country groups are staged as candidate dimension members.
    """

    def __init__(
        self, star: GrowingStar, countries: DataFrame | None, dictionary: SizedTable
    ) -> None:
        self.star = star
        self._dictionary = dictionary
        self._offered: dict[str, DataFrame] = {}
        if countries is not None:
            self.offer_countries(append_country_groups(countries))

    def offer_countries(self, countries: DataFrame) -> None:
        """Stage ``countries`` so that the next load to run inserts any missing from the dimension."""
        self._offered = {
            COUNTRY_DIM.table: to_country_members(deduplicate_countries(countries))
        }

    def load_records(self, load_no: int, records: DataFrame) -> None:
        """Load the batches in ``records`` that no earlier load contained. Rerunning a load is a no-op.

        The ``loaded_batches`` table stores every raw batch seen, and its key index is used to find duplicates.
        """
        star = self.star
        if star.has_load(load_no):
            return
        prior_loads = star.finished_loads()
        index = KeyIndex(star.spark, star.root, LOADED_BATCHES, BATCH_COLUMNS)
        incoming = drop_empty_rows(records, BATCH_COLUMNS).select(
            *BATCH_COLUMNS, "record_id"
        )
        with scratch_scope():
            matched, _ = match_history(incoming, "record_id", index, prior_loads)
            unseen = matched.filter(F.isnull(EARLIER_LOAD)).select(*incoming.columns)
            new_batches = write_version(unseen, star.root, LOADED_BATCHES, load_no)
        steps = partial(index.prepare, [*prior_loads, load_no]), partial(
            self.load_new_batches, load_no, new_batches
        )
        commit_index, _ = run_concurrently(star.spark, *steps)
        commit_index()

    def load_new_batches(self, load_no: int, batches: SizedTable) -> None:
        """Load raw batches in ``record_id`` order. They must be deduplicated and not previously loaded."""
        if self.star.has_load(load_no):
            return
        translated = translate_values(
            batches.df.drop("scholarship_type"), self._dictionary
        )
        staged = batches.derive(apply_schema(translated, STAGED_BATCH_SCHEMA))
        self.star.append(load_no, staged, self._offered)
        self._offered = {}


def star_incremental_load(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Incrementally load batch records into a stored star schema, one academic year of deliveries per load.

    Loads that are already stored under ``output_root`` are skipped. Returns the facts joined to their
    dimensions, with the load number that inserted each fact and specialization.
    """
    star = GrowingStar(spark, TRACEABLE_STAR, resolve_output_root(spark, output_root))
    loader = BatchLoader(
        star,
        read_input(spark, data_dir, "country_stats"),
        read_value_dictionary(spark, data_dir),
    )
    records = read_input(spark, data_dir, "scholarship_batches")
    for load_no, year_filter in enumerate(
        _academic_year_filters("received_at"), start=1
    ):
        loader.load_records(load_no, records.filter(year_filter))
    return (
        star.open()
        .joined()
        .select(
            "scholarships_id",
            "record_id",
            "load_no",
            "country_name",
            "spec_id",
            "spec_desc",
            F.col(f"{SPECIALIZATION_DIM.table}_load_no").alias("spec_load_no"),
            "student_count",
        )
    )


def late_country_replay(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load batches and late-arriving countries by year, deferring each batch until its country is known.

    Countries are read from the revision feed by publication time; the country list and groups only arrive
    in the third load. Returns every stored batch with its status (``fact`` or ``waiting``), the load it
    arrived in and the load that wrote it to the fact table. Loads that are already stored are skipped.
    """
    star = GrowingStar(spark, REPLAYING_STAR, resolve_output_root(spark, output_root))
    loader = BatchLoader(star, None, read_value_dictionary(spark, data_dir))
    records = read_input(spark, data_dir, "scholarship_batches")
    revisions = read_input(spark, data_dir, "country_revisions")
    order_by = ["published_at", "revision_id"]
    country_list = append_country_groups(read_input(spark, data_dir, "country_stats"))
    year_filters = zip(
        _academic_year_filters("received_at"), _academic_year_filters("published_at")
    )
    for load_no, (received_filter, published_filter) in enumerate(
        year_filters, start=1
    ):
        latest = first_per_key(
            revisions.filter(published_filter), ["country"], order_by, last=True
        )
        # Revisions have newer data, so the minimum row_id gives them precedence over the country list.
        countries = latest.withColumn("row_id", F.lit(-(2**63))).select(
            *country_list.columns
        )
        loader.offer_countries(
            countries.union(country_list) if load_no == COUNTRY_LIST_LOAD else countries
        )
        loader.load_records(load_no, records.filter(received_filter))

    facts = star.open().joined().withColumnRenamed("load_no", "fact_load_no")
    pending = star.waiting().withColumnsRenamed(
        {"country": "country_name", "specialization": "spec_desc"}
    )
    return facts.unionByName(pending, allowMissingColumns=True).select(
        "record_id",
        "country_name",
        "spec_desc",
        "student_count",
        F.col(ARRIVAL_LOAD_COLUMN).alias("load_no"),
        "fact_load_no",
        F.when(F.isnull("fact_load_no"), "waiting").otherwise("fact").alias("status"),
    )


def delivery_repeat_check(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Classify each record as new or duplicate, and identify the first occurrence of its batch.

    All but the three latest deliveries are stored as history (load 0). Those three are then checked
    against it and appended one at a time. Each check reads only a few pages of the history; its read
    metrics are logged and stored as ``readings``. Loads that are already stored are skipped.
    """
    records = read_input(spark, data_dir, "scholarship_batches")
    received_at = F.col("received_at")
    latest = (
        records.select(received_at)
        .distinct()
        .orderBy(received_at.desc())
        .limit(CHECKED_DELIVERIES)
    )
    timestamp_rows = latest.select(received_at.cast("string")).collect()
    timestamps = [F.lit(ts).cast("timestamp_ntz") for (ts,) in timestamp_rows]
    load_filters = {
        CHECKED_DELIVERIES - offset: received_at == ts
        for offset, ts in enumerate(timestamps)
    }
    load_filters[0] = received_at < timestamps[-1] if timestamps else F.lit(False)
    duplicate_log = DuplicateLog(
        spark, resolve_output_root(spark, output_root), BATCH_COLUMNS, "record_id"
    )
    for load_no in sorted(load_filters):
        duplicate_log.check(
            load_no,
            drop_empty_rows(records.filter(load_filters[load_no]), BATCH_COLUMNS),
        )
    return duplicate_log.outcomes().select(
        "record_id", "load_no", "outcome", "first_record_id", "first_load_no"
    )


def country_dimension_upsert(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Upsert the revision feed into the country dimension, initializing it from the country list if missing."""
    root = resolve_output_root(spark, output_root)
    if not list_snapshot_versions(spark, root, REVISED_COUNTRIES):
        init_revised_countries(read_input(spark, data_dir, "country_stats"), root)
    merged = merge_revisions(read_input(spark, data_dir, "country_revisions"), root)
    return merged.drop("published_at")


def init_revised_countries(countries: DataFrame, root: str) -> None:
    """Write version 0 of the revised country dimension, deduplicated by name and keyed in source order."""
    with scratch_scope():
        members = assign_surrogate_keys(
            to_country_members(deduplicate_countries(countries)), COUNTRY_DIM
        ).withColumns(
            {
                "published_at": F.lit(None).cast("timestamp_ntz"),
                "revision_id": F.lit(None).cast("bigint"),
                "origin": F.lit("kept"),
            }
        )
        write_snapshot(members, root, REVISED_COUNTRIES, 0)


def merge_revisions(revisions: DataFrame, root: str) -> DataFrame:
    """Upsert ``revisions`` into the revised country dimension, then write and return the new snapshot.

    Each country takes all attributes from its latest revision and keeps its surrogate key; new countries
    get the next keys. Each member stores its revision, so stale or replayed rows have no effect.
    """
    spark = revisions.sparkSession
    version = list_snapshot_versions(spark, root, REVISED_COUNTRIES)[-1] + 1
    current = read_snapshot(spark, root, REVISED_COUNTRIES, before=version)
    natural_key = COUNTRY_DIM.natural_key
    order_by = ["published_at", "revision_id"]
    updates = to_country_members(nan_to_null(revisions)).select(
        natural_key, *COUNTRY_DIM.attributes, *order_by
    )
    # A member that was never revised has a null published_at, which sorts before any revision.
    candidates = updates.dropna(subset=[natural_key]).unionByName(
        current.select(*updates.columns)
    )
    latest = first_per_key(candidates, [natural_key], order_by, last=True).drop(
        SOURCE_ROWS_COLUMN
    )
    with scratch_scope():
        existing_keys = current.select(natural_key, COUNTRY_DIM.key, "origin")
        merged = materialize(
            latest.join(existing_keys, natural_key, "left"),
            next_id=F.count(COUNTRY_DIM.key),
        )
        is_new = F.col(COUNTRY_DIM.key).isNull()
        new_members = merged.derive(merged.df.filter(is_new).drop(COUNTRY_DIM.key))
        inserted = with_dense_key(
            new_members, COUNTRY_DIM.key, [natural_key], merged.metrics["next_id"]
        )
        origin = (
            F.when(
                F.col("origin").isNull() | (F.col("origin") == "inserted"), "inserted"
            )
            .when(F.col("revision_id").isNotNull(), "updated")
            .otherwise("kept")
        )
        members = (
            merged.df.filter(~is_new).unionByName(inserted).withColumn("origin", origin)
        )
        return write_snapshot(
            members.select(*current.columns), root, REVISED_COUNTRIES, version
        ).df


def _academic_year_filters(timestamp_column: str) -> list[Column]:
    """Return one predicate per academic year; the first has no lower bound and the last no upper bound."""
    ts = F.col(timestamp_column)
    year_starts = [academic_year_start(year) for year in ACADEMIC_YEARS[1:]]
    bounded_filters = [
        (ts >= start) & (ts < end) for start, end in pairwise(year_starts)
    ]
    return [ts < year_starts[0], *bounded_filters, ts >= year_starts[-1]]


JOBS = (
    star_incremental_load,
    late_country_replay,
    delivery_repeat_check,
    country_dimension_upsert,
)
