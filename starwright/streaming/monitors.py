"""Streaming jobs that incrementally maintain small summary tables with one row per group.

Each micro-batch is aggregated independently and merged into the stored table. All metrics are sums
or maxima, so the results do not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starwright.functions.cells import count_true, is_missing, sum_or_zero
from starwright.operators.lookup import flag_matches
from starwright.operators.recode import translate_values
from starwright.plans.inputs import ACADEMIC_YEARS, BATCH_COLUMNS, academic_year_start
from starwright.sources.tables import SizedTable
from starwright.sources.versions import read_snapshot
from starwright.streaming.batches import stream_distinct_batches
from starwright.streaming.runner import Feed, deduplicate_stream, merge_into_snapshot

DASHBOARD_TOTALS_TABLE = "dashboard_totals"
DAILY_QUALITY_TABLE = "daily_quality"
COUNTRY_LATEST_TABLE = "country_latest"

_TOTALS_KEYS = ("academic_year", "country", "sex")
_QUALITY_METRICS = (
    "row_count",
    "missing_cells",
    "empty_rows",
    "unknown_countries",
    "late_rows",
)
_TRACKED_INDICATORS = ("population", "gdp_per_capita")


def track_dashboard_totals(
    spark: SparkSession, config: Feed, dictionary: SizedTable
) -> StreamingQuery:
    """Maintain deduplicated batch and student counts by academic year, destination country and sex."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = translate_values(batch_df, dictionary, _TOTALS_KEYS).select(
            *_TOTALS_KEYS,
            F.lit(1).alias("batches"),
            F.col("student_count").alias("students"),
        )
        agg_exprs = _sum_columns("batches", "students")
        merge_into_snapshot(
            updates_df,
            config.output_root,
            DASHBOARD_TOTALS_TABLE,
            batch_id,
            _TOTALS_KEYS,
            agg_exprs,
        )

    return config.start(
        stream_distinct_batches(spark, config), DASHBOARD_TOTALS_TABLE, process_batch
    )


def read_dashboard_totals(spark: SparkSession, output_root: str) -> DataFrame:
    """Read the latest snapshot written by :func:`track_dashboard_totals`."""
    return _read_latest_snapshot(spark, output_root, DASHBOARD_TOTALS_TABLE)


def track_daily_quality(
    spark: SparkSession, config: Feed, dictionary: SizedTable
) -> StreamingQuery:
    """Maintain counts of rows, missing values, unknown countries and late records per received date.

    A record is late if it was received after the end of its academic year.
    """
    country = F.col("country")
    late_flag = count_true(
        (F.col("academic_year") == year)
        & (F.col("received_at") >= academic_year_start(int(year) + 1))
        for year in ACADEMIC_YEARS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        missing_count = count_true(is_missing(batch_df, name) for name in BATCH_COLUMNS)
        updates_df = flag_matches(
            batch_df, country, dictionary, F.col("term"), "known"
        ).select(
            F.col("received_at").cast("date").alias("received_date"),
            F.lit(1).alias("row_count"),
            missing_count.alias("missing_cells"),
            (missing_count == len(BATCH_COLUMNS)).cast("int").alias("empty_rows"),
            (country.isNotNull() & ~F.col("known"))
            .cast("int")
            .alias("unknown_countries"),
            late_flag.alias("late_rows"),
        )
        passed = (F.sum("row_count") > F.sum("empty_rows")).alias("passed")
        agg_exprs = [*_sum_columns(*_QUALITY_METRICS), passed]
        merge_into_snapshot(
            updates_df,
            config.output_root,
            DAILY_QUALITY_TABLE,
            batch_id,
            ["received_date"],
            agg_exprs,
        )

    records_df = config.records(spark, "scholarship_batches").select(
        "received_at", *BATCH_COLUMNS
    )
    return config.start(records_df, DAILY_QUALITY_TABLE, process_batch)


def read_daily_quality(spark: SparkSession, output_root: str) -> DataFrame:
    """Read the latest snapshot written by :func:`track_daily_quality`."""
    return _read_latest_snapshot(spark, output_root, DAILY_QUALITY_TABLE)


def track_country_latest(spark: SparkSession, config: Feed) -> StreamingQuery:
    """Maintain each country's latest revision and its latest non-null population and GDP.

    Each indicator is stored with its source revision, so an older revision cannot overwrite it.
    """
    order_cols = ("published_at", "revision_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = batch_df.select(
            F.col("country").alias("country_name"),
            F.lit(1).alias("revisions"),
            F.struct(*order_cols).alias("last"),
            *(
                F.when(
                    F.col(name).isNotNull(),
                    F.struct(*order_cols, F.col(name).alias("value")),
                ).alias(name)
                for name in _TRACKED_INDICATORS
            ),
        )
        agg_exprs = [
            *_sum_columns("revisions"),
            *(F.max(c).alias(c) for c in ("last", *_TRACKED_INDICATORS)),
        ]
        merge_into_snapshot(
            updates_df,
            config.output_root,
            COUNTRY_LATEST_TABLE,
            batch_id,
            ["country_name"],
            agg_exprs,
        )

    revisions_df = config.records(spark, "country_revisions").select(
        "country", *order_cols, *_TRACKED_INDICATORS
    )
    valid_df = revisions_df.filter(F.col("country").isNotNull())
    return config.start(
        deduplicate_stream(valid_df, ["revision_id"]),
        COUNTRY_LATEST_TABLE,
        process_batch,
    )


def read_country_latest(spark: SparkSession, output_root: str) -> DataFrame:
    """Read the latest snapshot written by :func:`track_country_latest`, flattening its structs."""
    return _read_latest_snapshot(spark, output_root, COUNTRY_LATEST_TABLE).select(
        "country_name",
        "revisions",
        "last.revision_id",
        "last.published_at",
        *(F.col(name)["value"].alias(name) for name in _TRACKED_INDICATORS),
    )


def _sum_columns(*columns: str) -> list[Column]:
    return [sum_or_zero(name).alias(name) for name in columns]


def _read_latest_snapshot(
    spark: SparkSession, output_root: str, name: str
) -> DataFrame:
    snapshot_df = read_snapshot(spark, output_root, name)
    if snapshot_df is None:
        raise FileNotFoundError(f"{name} has not been stored under {output_root} yet")
    return snapshot_df
