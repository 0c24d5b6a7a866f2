"""Flattening nested ballots into named columns and nesting them back."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotspark.schema import FLAT_FIELDS


def project_nested(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Select nested paths as flat columns: ``{alias: "a.b.c"}``.

    A NULL enclosing record gives NULL.  With Parquet, only the named leaves
    are read from storage.
    """
    return df.select([F.col(path).alias(alias) for alias, path in fields.items()])


def flatten_all(df: DataFrame, with_id: bool = True) -> DataFrame:
    """The 17 flat ballot columns (16 without ``_id``), values verbatim."""
    fields = dict(FLAT_FIELDS) if with_id else {k: v for k, v in FLAT_FIELDS.items() if k != "_id"}
    return project_nested(df, fields)


def nest_columns(flat: DataFrame | None = None) -> list[Column]:
    """Column expressions rebuilding the nested ballot from flat columns.

    Records are never NULL; a NULL leaf stays a NULL leaf.
    """
    c = F.col
    voter = F.struct(
        c("voter_id").alias("voter_id"), c("first_name").alias("first_name"),
        c("last_name").alias("last_name"),
        F.struct(c("street").alias("street"), c("city").alias("city"),
                 c("state").alias("state"), c("zip_code").alias("zip_code")).alias("address"),
        c("birth_date").alias("birth_date"), c("gender").alias("gender"),
    ).alias("voter")
    vote = F.struct(
        c("voting_date").alias("voting_date"), c("voting_location").alias("voting_location"),
        F.struct(c("election_type").alias("type"), c("election_year").alias("year")).alias("election"),
        c("vote_valid").alias("vote_valid"),
        F.struct(c("party").alias("party")).alias("voting_choice"),
    ).alias("vote")
    return [voter, vote]


def nest_ballots(flat: DataFrame) -> DataFrame:
    """Rebuild nested ballot documents from the flat columns (inverse of
    :func:`flatten_all`); keeps ``_id`` when present."""
    head = [F.col(n) for n in ("_id", "voting_time") if n in flat.columns]
    return flat.select(*head, *nest_columns())
