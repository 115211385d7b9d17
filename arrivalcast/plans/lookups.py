"""Lookups for enriching flights with aircraft and airport data.

A lookup row is usable if it has the attributes that the features need. Training joins on exact tail
numbers; scoring normalises case and padding first.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from arrivalcast.functions.schedule import years_since
from arrivalcast.functions.sql import all_not_null, with_columns
from arrivalcast.functions.text import (
    normalize_join_key,
    parse_padded_integer,
    normalize_name,
)
from arrivalcast.operators.cleaning import sanitize
from arrivalcast.operators.joins import (
    Lookup,
    join_lookups,
    deduplicate_with_counts,
    with_size_stats,
)
from arrivalcast.sources.scratch import materialize


@dataclass(frozen=True)
class LookupSpec:
    """A lookup table's name, join key, required non-null columns, and the flight columns that reference it."""

    name: str
    key: str
    required: tuple[str, ...]
    serves: tuple[str, ...]

    @property
    def is_usable(self) -> str:
        return all_not_null((self.key, *self.required))


PLANES = LookupSpec(
    "planes", "tailnum", required=("year", "manufacturer"), serves=("TailNum",)
)
AIRPORTS = LookupSpec(
    "airports", "iata", required=("city", "state"), serves=("Origin", "Dest")
)
CARRIERS = LookupSpec(
    "carriers", "Code", required=("Description",), serves=("UniqueCarrier",)
)

# The lookup name used in reports for each flight column.
LOOKUP_NAMES = {
    "TailNum": "plane",
    "Origin": "origin",
    "Dest": "dest",
    "UniqueCarrier": "carrier",
}

_AIRPORT_SUFFIXES = {
    "iata": "",
    "city": "_City",
    "state": "_State",
    "lat": "_Lat",
    "long": "_Long",
}


def build_raw_plane_lookup(planes: DataFrame) -> Lookup:
    """Build a lookup of raw ``PlaneYear`` and ``PlaneManufacturer``, keyed by exact ``TailNum``."""
    usable_df = planes.filter(PLANES.is_usable)
    return Lookup(
        usable_df.selectExpr(
            "tailnum AS TailNum",
            "year AS PlaneYear",
            "manufacturer AS PlaneManufacturer",
        ),
        "TailNum",
    )


def build_plane_lookup(planes: DataFrame) -> Lookup:
    """Build a lookup of ``BuildYear`` (null if not an integer) and ``PlaneManufacturer``, keyed by exact ``TailNum``."""
    lookup_df, key = build_raw_plane_lookup(planes)
    return Lookup(
        lookup_df.selectExpr(
            key,
            f"{parse_padded_integer('PlaneYear')} AS BuildYear",
            "PlaneManufacturer",
        ),
        key,
    )


def build_normalized_plane_lookup(planes: DataFrame) -> Lookup:
    """Build a lookup of ``BuildYear`` and normalised ``PlaneManufacturer``, keyed by normalised ``TailNum``."""
    lookup_df, key = build_plane_lookup(planes)
    return Lookup(
        with_columns(
            with_normalized_tail_number(lookup_df),
            {"PlaneManufacturer": normalize_name("PlaneManufacturer")},
        ),
        key,
    )


def with_normalized_tail_number(df: DataFrame) -> DataFrame:
    """Normalise the case of ``TailNum`` and trim its padding."""
    return with_columns(df, {"TailNum": normalize_join_key("TailNum")})


def build_airport_lookup(airports: DataFrame, role: str) -> Lookup:
    """Build a lookup of city, state and coordinates. The flight column ``role`` is the join key and column prefix."""
    return Lookup(
        airports.filter(AIRPORTS.is_usable).selectExpr(*_alias_airport_columns(role)),
        role,
    )


def get_match_count_column(key: str) -> str:
    """Return the name of the column counting the lookup rows a joined row represents (null if unmatched)."""
    return f"{LOOKUP_NAMES[key]}_matches"


def one_by_one(lookup: Lookup) -> Lookup:
    """Add a match count of 1 to every lookup row. Duplicates are kept, so they fan out the join."""
    return Lookup(
        lookup.table.selectExpr("*", f"1L AS {get_match_count_column(lookup.key)}"),
        lookup.key,
    )


def counted(lookup: Lookup, *columns: str) -> Lookup:
    """Deduplicate the lookup on its key and ``columns``, storing the row count in the match count column.

    Duplicates then no longer fan out the join, which suits any caller that aggregates or deduplicates.
    """
    lookup_df, key = lookup
    return Lookup(
        with_size_stats(
            deduplicate_with_counts(
                lookup_df.select(key, *columns), get_match_count_column(key)
            )
        ),
        key,
    )


class AirportSurrogateKeys:
    """Integer surrogate keys for airports, equal if and only if the sanitised attributes are equal.

    Flights can be shuffled with two keys instead of ten columns, and the attributes joined back afterwards.
    """

    def __init__(self, airports: DataFrame):
        usable_df = airports.filter(AIRPORTS.is_usable).selectExpr(
            "iata AS as_written", *_AIRPORT_SUFFIXES
        )
        distinct_df = deduplicate_with_counts(
            sanitize(usable_df, ["iata", "city", "state"]), "matches"
        )
        attributes = ", ".join(_AIRPORT_SUFFIXES)
        # The upper 32 bits of a key are a hash; the lower 32 bits are a rank that resolves hash collisions.
        window = f"OVER (PARTITION BY digest ORDER BY {attributes})"
        keyed_df = distinct_df.selectExpr(
            "*", f"hash({attributes}) AS digest"
        ).selectExpr(
            "*",
            f"shiftleft(bigint(digest), 32) + rank() {window} AS place",
            f"row_number() {window} = rank() {window} AS is_first",
        )
        self._table = with_size_stats(keyed_df)

    def lookup(self, role: str) -> Lookup:
        """Build a lookup of the surrogate key ``<role>_place`` and the match count, keyed by raw airport code."""
        select_exprs = (
            f"as_written AS {role}",
            f"place AS {role}_place",
            f"matches AS {get_match_count_column(role)}",
        )
        return Lookup(self._table.selectExpr(*select_exprs), role)

    def describe(self, flights: DataFrame) -> DataFrame:
        """Replace both surrogate keys with the airport code, city, state and coordinates."""
        attributes_df = self._table.filter("is_first")
        lookups = [
            Lookup(
                attributes_df.selectExpr(
                    f"place AS {role}_place", *_alias_airport_columns(role)
                ),
                f"{role}_place",
            )
            for role in AIRPORTS.serves
        ]
        return join_lookups(flights, lookups).drop(*(lookup.key for lookup in lookups))


def _alias_airport_columns(role: str) -> list[str]:
    return [
        f"{column} AS {role}{suffix}" for column, suffix in _AIRPORT_SUFFIXES.items()
    ]


def with_plane_age(flights: DataFrame) -> DataFrame:
    """Replace ``BuildYear`` with the aircraft's age in the year of the flight."""
    return flights.selectExpr(
        "*", f"{years_since('BuildYear', 'Year')} AS PlaneAge"
    ).drop("BuildYear")


def materialize_plane_lookup(planes: DataFrame) -> Lookup:
    """Materialise the normalised plane lookup once, for jobs that join it to many batches."""
    lookup_df, key = build_normalized_plane_lookup(planes)
    return Lookup(materialize(lookup_df), key)


def with_normalized_plane_lookup(
    flights: DataFrame, planes: DataFrame | Lookup
) -> DataFrame:
    """Normalise ``TailNum`` and add ``matched``, a normalised ``PlaneManufacturer`` and ``PlaneAge``.

    Each flight yields one row per matching aircraft, or one row with null aircraft columns if unmatched.
    ``planes`` is either the raw planes table or the result of ``materialize_plane_lookup``.
    """
    lookup = (
        planes if isinstance(planes, Lookup) else build_normalized_plane_lookup(planes)
    )
    joined_df = join_lookups(with_normalized_tail_number(flights), [lookup])
    return with_plane_age(
        joined_df.selectExpr("*", "PlaneManufacturer IS NOT NULL AS matched")
    )
