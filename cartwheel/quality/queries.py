"""Entry points that run the data quality checks on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.quality import drift, file_checks, landing_checks, star_checks
from cartwheel.schemas import FACT_TABLE, PRODUCT
from cartwheel.sources.tables import landed_events, read_table, read_stored_star
from cartwheel.sources.warehouse import Warehouse
from cartwheel.star import LOOK_BACK


def raw_file_intake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each delivered file's eligibility for cleaning, its header drift, and the file it duplicates, if any."""
    return file_checks.intake_report(read_table(spark, sf_dir, "raw_lines"))


def raw_schema_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the type of each column in each raw file from all of its values."""
    return file_checks.infer_schemas(read_table(spark, sf_dir, "raw_lines"))


def raw_value_losses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the unparseable timestamps, ids and prices that cleaning sets to null, per raw file and column."""
    return file_checks.lost_values(read_table(spark, sf_dir, "raw_lines"))


def landing_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten latest rows of the landing table."""
    return landing_checks.latest_rows(landed_events(spark, sf_dir), 10)


def landing_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the nulls, cardinality, skew and string length of each landing column per drop."""
    return landing_checks.column_profile(landed_events(spark, sf_dir))


def landing_rows_without_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine and return the landed rows that a refresh discards due to a null join key."""
    return landing_checks.quarantine_rows_without_fact(
        Warehouse.scratch(spark), landed_events(spark, sf_dir)
    )


def drop_overlap_and_lateness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each drop is duplicated, redelivered or late."""
    return landing_checks.overlap_and_lateness(landed_events(spark, sf_dir))


def drop_distribution_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure distribution drift between consecutive drops for event type, brand, category, price band and hour."""
    return drift.distribution_drift(landed_events(spark, sf_dir))


def longest_event_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten longest gaps between events of each type, which can indicate outages or missing files."""
    return drift.longest_silences(landed_events(spark, sf_dir))


def brand_spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List landed brands that differ from a more frequent one only in case, surrounding spaces or Unicode form."""
    return drift.spelling_variants(landed_events(spark, sf_dir))


def reconcile_landing_with_star(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the matched, landed-only and stored-only rows per day."""
    return landing_checks.reconcile(
        landed_events(spark, sf_dir), read_stored_star(spark, sf_dir)
    )


def audit_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row counts used to audit a load: landing, staged event keys, dimensions and facts."""
    return star_checks.row_counts(
        landed_events(spark, sf_dir), read_stored_star(spark, sf_dir)
    )


def product_row_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number the duplicates of each id in the live product dimension, to check whether it needs restoring."""
    return star_checks.number_duplicates(
        read_stored_star(spark, sf_dir).members(PRODUCT), PRODUCT.key
    )


def dimension_duplicate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate natural keys in each dimension."""
    return star_checks.duplicate_keys(read_stored_star(spark, sf_dir))


def fact_orphan_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find foreign keys in the fact table that have no matching dimension row."""
    return star_checks.orphan_keys(read_stored_star(spark, sf_dir))


def unused_dimension_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the dimension rows that no fact references, per dimension and load."""
    return star_checks.unused_members(read_stored_star(spark, sf_dir))


def fact_repeated_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate facts and report the cause of each."""
    return star_checks.repeated_facts(read_stored_star(spark, sf_dir))


def facts_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the fact table as of two hours before its last load, without restoring it."""
    star = read_stored_star(spark, sf_dir)
    return star.as_of(star.last_loaded_at([FACT_TABLE]) - LOOK_BACK).facts


def daily_totals_then_and_now(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare current daily counts and amounts per event type with those as of two hours before the last load."""
    star = read_stored_star(spark, sf_dir)
    return star_checks.compare_totals_as_of(
        star, star.last_loaded_at([FACT_TABLE]) - LOOK_BACK
    )


def load_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the latency from event time to load time for the facts in each load."""
    return star_checks.freshness(read_stored_star(spark, sf_dir))


def star_growth_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the size of every star table at each commit."""
    return star_checks.growth_history(read_stored_star(spark, sf_dir))
