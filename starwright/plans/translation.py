"""Jobs that translate batch text and check the dictionaries for coverage and consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.cells import is_blank, get_string_columns
from starwright.operators.components import connected_components
from starwright.operators.edit_distance import find_nearest_terms, find_one_edit_edges
from starwright.operators.lookup import flag_matches, lookup
from starwright.operators.numbering import with_unique_ids
from starwright.operators.profiling import unpivot_cells, value_counts
from starwright.operators.recode import merge_dictionaries, translate_values
from starwright.plans.inputs import (
    BATCH_TEXT_COLUMNS,
    DESCRIPTIVE_COLUMNS,
    read_input,
    read_value_dictionary,
)
from starwright.session import run_concurrently
from starwright.sources.tables import SizedTable, materialize

# Dictionary name to input table, in order of precedence.
DICTIONARY_TABLES = {"value": "value_dictionary", "title": "title_dictionary"}


def recode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate the string columns of each batch record and count the cells that matched a term."""
    records = read_input(spark, data_dir, "scholarship_batches")
    text_df = records.select("record_id", *get_string_columns(records))
    return translate_values(
        text_df, read_value_dictionary(spark, data_dir), count_as="replaced_cells"
    )


def recode_large_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate each specialization with the value dictionary, falling back to the title dictionary.

    The title dictionary grows with the data, so it is broadcast only if its measured size is small.
    """
    records = read_input(spark, data_dir, "scholarship_batches").select(
        "record_id", "specialization"
    )
    return lookup(
        records,
        _read_layered_dictionaries(spark, data_dir),
        {"specialization": "term"},
        "left",
    ).select(
        "record_id",
        F.coalesce("term_label", "specialization").alias("spec_desc"),
        F.coalesce("source", F.lit("none")).alias("label_source"),
    )


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values missing from the value dictionary, with their row counts and the likely cause."""
    records = read_input(spark, data_dir, "scholarship_batches")
    dictionary = read_value_dictionary(spark, data_dir)
    value_counts_df = value_counts(records, DESCRIPTIVE_COLUMNS, "record_id").dropna(
        subset=["cell_value"]
    )
    unmatched_df = lookup(
        value_counts_df, dictionary, {"cell_value": "term"}, "left_anti"
    )
    unmatched_df = flag_matches(
        unmatched_df, F.col("cell_value"), dictionary, F.col("term_label"), "is_label"
    )
    unmatched_df = flag_matches(
        unmatched_df, F.trim("cell_value"), dictionary, F.trim("term"), "is_padded"
    )
    reason = (
        F.when(is_blank(F.col("cell_value")), "blank")
        .when(F.col("is_label"), "already_label")
        .when(F.col("is_padded"), "padding")
        .otherwise("unknown")
    )
    return unmatched_df.select(
        "column_name",
        "cell_value",
        "row_count",
        F.col("first_id").alias("first_record_id"),
        reason.alias("reason"),
    )


def dictionary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uses and synonyms per term in both dictionaries, and flag labels that are padded or also terms."""
    value_entries, title_entries = (
        read_input(spark, data_dir, table).select(
            F.lit(name).alias("dictionary_name"), "*"
        )
        for name, table in DICTIONARY_TABLES.items()
    )
    entries = materialize(value_entries.union(title_entries).distinct())
    terms = entries.df.select("dictionary_name", F.col("term").alias("term_label"))
    label_stats = (
        entries.df.groupBy("dictionary_name", "term_label")
        .agg((F.count("*") - 1).alias("synonyms"))
        .join(
            terms.withColumn("chained", F.lit(True)),
            ["dictionary_name", "term_label"],
            "left",
        )
    )
    usage_counts = (
        unpivot_cells(
            read_input(spark, data_dir, "scholarship_batches"), BATCH_TEXT_COLUMNS
        )
        .groupBy(F.col("cell_value").alias("term"))
        .agg(F.count("*").alias("uses"))
    )
    return (
        lookup(entries.df, materialize(label_stats), ["dictionary_name", "term_label"])
        .join(usage_counts, "term", "left")
        .select(
            "dictionary_name",
            "term",
            "term_label",
            F.coalesce("uses", F.lit(0)).alias("uses"),
            "synonyms",
            (F.col("term_label") != F.trim("term_label")).alias("padded"),
            F.col("chained").isNotNull().alias("chained"),
        )
    )


def specialization_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster raw specializations connected by chains of single edits and pick a canonical spelling.

    The canonical spelling is the group's most frequent value, so its translation can be reused for the rest.
    """
    spellings = with_unique_ids(_count_by_specialization(spark, data_dir), "id").df
    components = connected_components(
        find_one_edit_edges(spellings, "id", "specialization")
    )
    clustered_df = materialize(
        spellings.join(components, "id", "left").withColumn(
            "component", F.coalesce("component", "id")
        )
    ).df
    by_frequency = F.struct(-F.col("row_count"), "specialization")
    group_stats = clustered_df.groupBy("component").agg(
        F.min(by_frequency)["specialization"].alias("usual_spelling"),
        F.count("*").alias("group_values"),
        F.sum("row_count").alias("group_rows"),
    )
    return lookup(clustered_df, materialize(group_stats), "component").drop(
        "id", "component"
    )


def suggest_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the label of the nearest term within edit distance 2 for each unmatched specialization."""
    terms, spellings = run_concurrently(
        spark,
        lambda: _read_layered_dictionaries(spark, data_dir),
        lambda: materialize(_count_by_specialization(spark, data_dir)).df,
    )
    unmatched_df = lookup(spellings, terms, {"specialization": "term"}, "left_anti")
    nearest_df = find_nearest_terms(unmatched_df, "specialization", terms.df, "term")
    return lookup(nearest_df, terms, {"nearest_term": "term"}, "left").select(
        "specialization",
        "row_count",
        "nearest_term",
        F.col("term_label").alias("suggested_label"),
        "edit_distance",
    )


def _read_layered_dictionaries(spark: SparkSession, data_dir: str) -> SizedTable:
    return merge_dictionaries(
        {
            name: read_input(spark, data_dir, table)
            for name, table in DICTIONARY_TABLES.items()
        }
    )


def _count_by_specialization(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_input(spark, data_dir, "scholarship_batches").dropna(
        subset=["specialization"]
    )
    return records.groupBy("specialization").agg(F.count("*").alias("row_count"))


JOBS = (
    recode_values,
    recode_large_dictionary,
    dictionary_coverage,
    dictionary_audit,
    specialization_variant_groups,
    suggest_translations,
)
