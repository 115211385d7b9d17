"""Aircraft and airport lookup joins, and audits of their join keys."""

from pyspark.sql import DataFrame, SparkSession

from arrivalcast.jobs import plane_ages
from arrivalcast.operators.joins import join_lookups
from arrivalcast.plans import audits, lookups
from arrivalcast.schema import FLIGHT_KEY, ROUTE
from arrivalcast.sources.tables import load_tables


def plane_lookup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the aircraft build year and manufacturer to each flight, joining on the exact tail number."""
    flights, planes = load_tables(spark, data_dir, "flights", "planes")
    lookup = lookups.build_raw_plane_lookup(planes)
    return join_lookups(flights, [lookup]).select(*FLIGHT_KEY, *lookup.table.columns)


def plane_lookup_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the aircraft age and manufacturer to each flight, ignoring case and padding in tail numbers."""
    joined = lookups.with_normalized_plane_lookup(
        *load_tables(spark, data_dir, "flights", "planes")
    )
    return joined.select(
        *FLIGHT_KEY, "TailNum", "matched", "PlaneManufacturer", "PlaneAge"
    )


def airport_role_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the city, state and coordinates of the origin and destination airports to each flight."""
    flights, airports = load_tables(spark, data_dir, "flights", "airports")
    airport_lookups = [lookups.build_airport_lookup(airports, role) for role in ROUTE]
    return join_lookups(flights, airport_lookups).select(
        *FLIGHT_KEY, *(c for lookup in airport_lookups for c in lookup.table.columns)
    )


def join_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the completed flights dropped from training for missing aircraft, origin or destination data."""
    return audits.lookup_coverage(
        *load_tables(spark, data_dir, "flights", "planes", "airports")
    )


def lookup_loss_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights dropped by the training lookups per carrier, with mean delays for dropped and retained flights."""
    return audits.summarize_lookup_losses(
        *load_tables(spark, data_dir, "flights", "planes", "airports"),
        by="UniqueCarrier"
    )


def unmatched_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tail numbers, airport codes and carrier codes that match no usable lookup row, with the reason."""
    return audits.find_unmatched_keys(*_load_flights_and_lookups(spark, data_dir))


def repeated_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lookup keys that would cause join fan-out."""
    return audits.find_duplicate_keys(*_load_flights_and_lookups(spark, data_dir))


def train_score_lookup_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the exact aircraft lookup used in training with the normalized lookup used in scoring."""
    return audits.compare_plane_lookups(
        *load_tables(spark, data_dir, "flights", "planes")
    )


def frequent_plane_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent aircraft ages, to help detect placeholder build years."""
    return plane_ages.get_most_frequent_ages(
        *load_tables(spark, data_dir, "flights", "planes")
    )


def median_age_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed flights with a matched aircraft, imputing missing ages with the median."""
    imputed = plane_ages.impute_median_age(
        *load_tables(spark, data_dir, "flights", "planes")
    )
    return imputed.select(*FLIGHT_KEY, "TailNum", "known_age", "PlaneAge")


def _load_flights_and_lookups(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dict[lookups.LookupSpec, DataFrame]]:
    specs = (lookups.PLANES, lookups.AIRPORTS, lookups.CARRIERS)
    flights, *tables = load_tables(
        spark, data_dir, "flights", *(spec.name for spec in specs)
    )
    return flights, dict(zip(specs, tables))
