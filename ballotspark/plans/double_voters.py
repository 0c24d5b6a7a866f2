"""People who seem to have voted under two voter numbers: same birth date, (nearly) the same name.

Comparing all names of a birth date would grow with the square of the voters.  Instead every
name is cut into three pieces.  Two edits can spoil two of them at most, so the third stands
unchanged in the other name, moved by no more than the edits allow.  Only names that share such a
piece, found by a plain equality join, are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotspark.functions.ballot import is_valid
from ballotspark.functions.dates import strict_date
from ballotspark.operators.reuse import materialize
from ballotspark.plans.quality import EDGE_SPACE
from ballotspark.schema import BIRTH_DATE, VOTER_ID

MAX_EDITS = 2


def full_name() -> Column:
    """First and last name in lower case without outer white space; NULL if either is missing."""
    first, last = (F.lower(F.regexp_replace(f"voter.{part}_name", EDGE_SPACE, "")) for part in ("first", "last"))
    return F.when((first != "") & (last != ""), F.concat_ws(" ", first, last))


def _letters() -> Column:
    """The characters that occur in a name, as bits of one number.

    A replaced character changes at most two bits, an inserted or deleted one at most one.
    """
    return F.aggregate(F.split("name", ""), F.lit(0),
                       lambda bits, c: bits.bitwiseOR(F.call_function("shiftleft", F.lit(1), F.ascii(c) % 32)))


def _piece_key(names: DataFrame, edits: int, moved: Column) -> DataFrame:
    """Adds ``key``, one number for the birth date, the length ``size``, the ``place`` and the text of a piece.

    The piece is cut from ``name`` where a name of length ``size`` has it, ``moved`` characters further on.
    Rows where ``name`` ends before that are dropped.
    """
    begin, end = (F.floor(F.col("size") * (F.col("place") + i) / (edits + 1)).cast("int") for i in (0, 1))
    return (names.where((begin + moved >= 0) & (end + moved <= F.length("name")) & (end > begin))
            .withColumn("key", F.xxhash64("birth", "size", "place", F.substring("name", begin + moved + 1, end - begin))))


def _own_pieces(names: DataFrame, edits: int) -> DataFrame:
    """``key, birth, name, letters`` for each piece of a name."""
    places = F.explode(F.array(*[F.lit(i) for i in range(edits + 1)]))
    pieces = names.select("birth", "name", "letters", F.length("name").alias("size"), places.alias("place"))
    return _piece_key(pieces, edits, F.lit(0)).select("key", "birth", "name", "letters")


def _sought_pieces(names: DataFrame, edits: int) -> DataFrame:
    """``key, birth, name, letters`` for each spot where a piece of a name up to ``edits`` shorter may stand in this one.

    Edits before piece ``i`` move it by at most ``i`` (if there were more, an earlier piece would do), and
    those behind it move it by at most ``edits - i`` against the names' difference in length.
    """
    spots = [F.struct(F.lit(shorter).alias("shorter"), F.lit(i).alias("place"), F.lit(moved).alias("moved"))
             for shorter in range(edits + 1) for i in range(edits + 1)
             for moved in range(max(-i, shorter - edits + i), min(i, shorter + edits - i) + 1)]
    pieces = (names.select("birth", "name", "letters", F.explode(F.array(*spots)).alias("spot"))
              .withColumn("size", F.length("name") - F.col("spot.shorter")).select("*", "spot.place", "spot.moved"))
    return _piece_key(pieces, edits, F.col("moved")).select("key", "birth", "name", "letters")


def similar_names(names: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """``birth, name, other, distance``: each two different names of one birth date that at most ``edits``
    inserted, deleted or replaced characters turn into one another.  ``names`` has distinct
    ``birth, name``; names have more than ``edits`` characters."""
    names = names.withColumn("letters", _letters())
    own = _own_pieces(names, edits).withColumnsRenamed({"name": "other", "letters": "other_letters"})
    longer = F.length("name") - F.length("other")
    # Names of equal length find each other twice.
    once = (longer > 0) | (F.col("name") < F.col("other"))
    # Most names that share a piece differ in too many letters, which is far cheaper to see than their distance.
    near = F.bit_count(F.col("letters").bitwiseXOR(F.col("other_letters"))) <= 2 * edits - longer
    return (_sought_pieces(names, edits).join(own, ["key", "birth"]).where(near & once)
            .withColumn("distance", F.levenshtein("name", "other", edits)).where(F.col("distance") > 0)
            .groupBy("birth", "name", "other").agg(F.min("distance").alias("distance")))


def misspelt_double_voters(ballots: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """Pairs of voter numbers with valid ballots of the same birth date and names at most ``edits``
    characters apart, with the smallest such distance."""
    people = materialize(
        ballots.where(is_valid() & F.col(VOTER_ID).isNotNull())
        .select(F.col(VOTER_ID).alias("voter_id"), strict_date(F.col(BIRTH_DATE)).alias("birth"), full_name().alias("name"))
        .where(F.col("birth").isNotNull() & F.col("name").isNotNull()).distinct())
    names = people.groupBy("birth", "name").agg((F.count("*") > 1).alias("shared"))
    pairs = similar_names(names.select("birth", "name"), edits).union(
        names.where("shared").select("birth", "name", F.col("name").alias("other"), F.lit(0)))
    others = people.select("birth", F.col("name").alias("other"), F.col("voter_id").alias("second"))
    a, b = F.col("voter_id"), F.col("second")
    return (pairs.join(people, ["birth", "name"]).join(others, ["birth", "other"])
            .where((a < b) | ((a != b) & (F.col("distance") > 0)))
            .groupBy(F.least(a, b).alias("voter_id"), F.greatest(a, b).alias("other_voter_id"))
            .agg(F.min("distance").cast("int").alias("distance")))
