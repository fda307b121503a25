"""Lookups for the six continents, which are defined as constants rather than loaded from source data."""

from typing import NamedTuple

from pyspark.sql import Column

from panelhouse.functions.text import map_lookup


class Continent(NamedTuple):
    number: int
    spanish: str
    english: str


# The warehouse's continent numbers with their Spanish and English names.
CONTINENTS = (
    Continent(1, "América del Norte", "North America"),
    Continent(2, "Sudamérica", "South America"),
    Continent(3, "Europa", "Europe"),
    Continent(4, "Asia", "Asia"),
    Continent(5, "Oceanía", "Oceania"),
    Continent(6, "África", "Africa"),
)

# Placeholder for countries that the geocoder could not resolve.
NO_CONTINENT = "Sin Continente"


def is_continent(number: Column) -> Column:
    """Return true if `number` identifies one of the six continents."""
    return number.between(1, len(CONTINENTS))


def continent_number(english: Column) -> Column:
    """Return the continent number for an English name, or null if there is no exact match."""
    return map_lookup(
        english, {continent.english: continent.number for continent in CONTINENTS}
    ).cast("bigint")


def english_name(number: Column) -> Column:
    """Return the English name for a continent number, or null if the number is unknown."""
    return map_lookup(
        number, {continent.number: continent.english for continent in CONTINENTS}
    )


def spanish_name(number: Column) -> Column:
    """Return the Spanish name for a continent number, or null if the number is unknown."""
    return map_lookup(
        number, {continent.number: continent.spanish for continent in CONTINENTS}
    )
