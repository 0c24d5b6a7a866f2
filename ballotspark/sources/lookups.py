"""Built-in lookup tables, used when a caller supplies none.

Jobs normally read the ``electors`` and ``state_codes`` tables from the data
root; these literals are the defaults when no table is supplied: the 538-elector
allocation and the postal codes of the states, DC and Puerto Rico.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballotspark.schema import ELECTORS_SCHEMA, STATE_CODES_SCHEMA

# Electors per state (50 states and the District of Columbia; 538 in all).
ELECTORS = {
    "Alabama": 9, "Alaska": 3, "Arizona": 11, "Arkansas": 6, "California": 55,
    "Colorado": 9, "Connecticut": 7, "Delaware": 3, "Florida": 29, "Georgia": 16,
    "Hawaii": 4, "Idaho": 4, "Illinois": 20, "Indiana": 11, "Iowa": 6,
    "Kansas": 6, "Kentucky": 8, "Louisiana": 8, "Maine": 4, "Maryland": 10,
    "Massachusetts": 11, "Michigan": 16, "Minnesota": 10, "Mississippi": 6,
    "Missouri": 10, "Montana": 3, "Nebraska": 5, "Nevada": 6, "New Hampshire": 4,
    "New Jersey": 14, "New Mexico": 5, "New York": 29, "North Carolina": 15,
    "North Dakota": 3, "Ohio": 18, "Oklahoma": 7, "Oregon": 7, "Pennsylvania": 20,
    "Rhode Island": 4, "South Carolina": 9, "South Dakota": 3, "Tennessee": 11,
    "Texas": 38, "Utah": 6, "Vermont": 3, "Virginia": 13, "Washington": 12,
    "West Virginia": 5, "Wisconsin": 10, "Wyoming": 3, "District of Columbia": 3,
}

# Postal codes of the 50 states, the District of Columbia and Puerto Rico.
STATE_CODES = {
    "Alabama": "AL", "Alaska": "AK", "Arizona": "AZ", "Arkansas": "AR",
    "California": "CA", "Colorado": "CO", "Connecticut": "CT", "Delaware": "DE",
    "District of Columbia": "DC", "Florida": "FL", "Georgia": "GA", "Hawaii": "HI",
    "Idaho": "ID", "Illinois": "IL", "Indiana": "IN", "Iowa": "IA", "Kansas": "KS",
    "Kentucky": "KY", "Louisiana": "LA", "Maine": "ME", "Maryland": "MD",
    "Massachusetts": "MA", "Michigan": "MI", "Minnesota": "MN", "Mississippi": "MS",
    "Missouri": "MO", "Montana": "MT", "Nebraska": "NE", "Nevada": "NV",
    "New Hampshire": "NH", "New Jersey": "NJ", "New Mexico": "NM", "New York": "NY",
    "North Carolina": "NC", "North Dakota": "ND", "Ohio": "OH", "Oklahoma": "OK",
    "Oregon": "OR", "Pennsylvania": "PA", "Puerto Rico": "PR", "Rhode Island": "RI",
    "South Carolina": "SC", "South Dakota": "SD", "Tennessee": "TN", "Texas": "TX",
    "Utah": "UT", "Vermont": "VT", "Virginia": "VA", "Washington": "WA",
    "West Virginia": "WV", "Wisconsin": "WI", "Wyoming": "WY",
}


def electors_table(spark: SparkSession) -> DataFrame:
    """The default elector table: ``(state, electors)``, 51 rows summing to 538."""
    return spark.createDataFrame(list(ELECTORS.items()), ELECTORS_SCHEMA)


def state_codes_table(spark: SparkSession) -> DataFrame:
    """The default postal-code table: ``(state, state_code)``, 52 rows."""
    return spark.createDataFrame(list(STATE_CODES.items()), STATE_CODES_SCHEMA)
