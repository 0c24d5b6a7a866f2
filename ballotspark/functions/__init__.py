"""Column expressions built from Spark's own functions (no UDFs)."""

from ballotspark.functions.ballot import is_valid, percentage, top_order
from ballotspark.functions.dates import (
    age_band, age_years, strict_date, utc_micros, voter_age, voting_timestamp,
)

__all__ = [
    "is_valid", "percentage", "top_order", "age_band", "age_years", "strict_date",
    "utc_micros", "voter_age", "voting_timestamp",
]
