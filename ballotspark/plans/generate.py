"""Repeatable synthetic ballots at any scale.

Rows come from ``spark.range`` (split across tasks), and every random choice is
a hash of (seed, field, row number), so the same seed gives the same rows under
any partitioning and on any cluster.  Party odds come from an optional
``(state, p_republican)`` table; a state without odds gets even odds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotspark.operators.flatten import nest_columns
from ballotspark.operators.lookup import bounded_broadcast

# Invented name and address parts drawn uniformly (not real people or places).
FIRST_NAMES = ["Arlen", "Bryony", "Casimir", "Delphine", "Emrys", "Fenella", "Gideon",
               "Hollis", "Ilse", "Jory", "Keturah", "Lazlo", "Mireille", "Nestor",
               "Oriel", "Perpetua", "Quillon", "Rosamund", "Sorrel", "Tobiah"]
LAST_NAMES = ["Ashgrove", "Brambleton", "Copperfield", "Dunmore", "Elderwick", "Fairholm",
              "Glenrowan", "Hawthorne", "Ivybridge", "Juniper", "Kestrel", "Larkspur",
              "Marlowe", "Northcote", "Oakhurst", "Pennington", "Quarry", "Ravensworth"]
STREET_NAMES = ["Alder", "Birch", "Cedar", "Dogwood", "Elm", "Fern", "Hazel", "Juniper",
                "Laurel", "Maple", "Oak", "Pine", "Rowan", "Sycamore", "Willow", "Yew"]
STREET_KINDS = ["Street", "Avenue", "Road", "Lane", "Drive", "Court", "Place", "Way"]
CITY_PARTS = ["Ash", "Brook", "Clear", "Elder", "Fair", "Glen", "Haven", "Lake",
              "Mill", "North", "Oak", "River", "Silver", "Stone", "West", "Wood"]
CITY_ENDS = ["ford", "field", "haven", "ton", "dale", "crest", "burg", "view"]

ELECTION_TYPE = "Presidential Election"
ELECTION_YEAR = "2023"
VOTING_DATE = "2023-06-06"
ID_MULTIPLIER = 387420489  # 3**18, coprime to 10**9: ids are distinct below 10**9 rows
ID_SPACE = 1_000_000_000
BATCH_IDS = 100_000     # voter numbers set aside for each batch
_HASH_RANGE = 1 << 31


def _u(seed: int, field: str, n: Column) -> Column:
    """A repeatable draw in [0, 2**31) for row ``n``."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), n), F.lit(_HASH_RANGE))


def draw_category(seed: int, field: str, n: Column, values: list[str]) -> Column:
    """Uniform pick among ``values``."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.pmod(_u(seed, field, n), F.lit(len(values))) + 1).cast("int"))


def unique_voter_id(n: Column) -> Column:
    """Distinct decimal voter number of at most 9 digits for row ``n`` of all batches."""
    return F.pmod(n * F.lit(ID_MULTIPLIER), F.lit(ID_SPACE)).cast("string")


def draw_birth_date(seed: int, n: Column, on_date: Column) -> Column:
    """A ``yyyy-MM-dd`` birth date giving a calendar age from 18 to 90 on ``on_date``."""
    youngest = F.add_months(on_date, -18 * 12)
    oldest = F.date_add(F.add_months(on_date, -91 * 12), 1)
    span = F.datediff(youngest, oldest) + 1
    return F.date_format(F.date_sub(youngest, F.pmod(_u(seed, "birth", n), span).cast("int")),
                         "yyyy-MM-dd")


def format_voting_time(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss.ffffff`` text."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")


def draw_weighted_party(seed: int, n: Column, p_republican: Column) -> Column:
    """``Republican`` with probability ``p_republican``, else ``Democrat``."""
    return F.when(_u(seed, "party", n) / F.lit(float(_HASH_RANGE)) < p_republican,
                  F.lit("Republican")).otherwise(F.lit("Democrat"))


def expand_states(states: DataFrame, per_state: int) -> DataFrame:
    """``per_state`` numbered rows for every state: ``(n, state)`` with ``n``
    running over all rows.  Rows come from ``spark.range`` (split across tasks)
    and meet the small state list in a size-checked broadcast join."""
    names = states.select("state").where(F.col("state").isNotNull()).dropDuplicates()
    # Dense state index by name (the state list is a small lookup table).
    indexed = bounded_broadcast(names.withColumn(
        "state_index", (F.row_number().over(Window.orderBy("state")) - 1).cast("long")))
    n_states = indexed.count()
    rows = states.sparkSession.range(0, n_states * per_state).withColumnRenamed("id", "n")
    rows = rows.withColumn("state_index", (F.col("n") / F.lit(per_state)).cast("long"))
    return rows.join(indexed, "state_index").drop("state_index")


def _voting_time(seed: int, n: Column, on_date: Column) -> Column:
    secs = F.pmod(_u(seed, "time", n), F.lit(13 * 3600)) + F.lit(7 * 3600)
    micros = F.pmod(_u(seed, "micros", n), F.lit(1_000_000))
    ts = F.make_timestamp_ntz(
        F.year(on_date), F.month(on_date), F.dayofmonth(on_date),
        (secs / 3600).cast("int"), (F.pmod(secs, F.lit(3600)) / 60).cast("int"),
        (F.pmod(secs, F.lit(60)) + micros / F.lit(1_000_000)).cast("decimal(8,6)"))
    return format_voting_time(ts)


def generate_ballots(states: DataFrame, per_state: int = 60, seed: int = 42,
                     id_offset: int = 0, odds: DataFrame | None = None,
                     voting_date: str = VOTING_DATE, batch_ids: int | None = None) -> DataFrame:
    """``per_state`` ballots for every state in ``states`` (a ``state`` column),
    flattened without ``_id``.

    Batches with different ``id_offset`` share no voter number: each has ``batch_ids``
    numbers of its own, by default ``BATCH_IDS`` or the next power of ten that holds the
    batch.  Pass the same number for all batches if their sizes differ.  A batch that doesn't
    fit, or goes beyond the nine digits of a voter number, raises an error before anything is made.
    """
    wanted = per_state * states.where("state is not null").select("state").distinct().count()
    if batch_ids is None:
        batch_ids = max(BATCH_IDS, 10 ** len(str(max(wanted - 1, 0))))
    if id_offset < 0 or wanted > batch_ids or (id_offset + 1) * batch_ids > ID_SPACE:
        raise ValueError(f"batch {id_offset} of {wanted} ballots doesn't fit {batch_ids} of {ID_SPACE} voter numbers")
    rows = expand_states(states, per_state)
    n = F.col("n") + F.lit(id_offset * batch_ids)
    p_rep = F.lit(0.5)
    if odds is not None:
        rows = rows.join(bounded_broadcast(odds.select("state", "p_republican")), "state", "left")
        p_rep = F.coalesce(F.col("p_republican"), F.lit(0.5))
    day = F.lit(voting_date).cast("date")
    street = F.concat(
        (F.pmod(_u(seed, "house", n), F.lit(19999)) + 1).cast("string"), F.lit(" "),
        draw_category(seed, "street", n, STREET_NAMES), F.lit(" "),
        draw_category(seed, "street_kind", n, STREET_KINDS))
    city = F.concat(draw_category(seed, "city1", n, CITY_PARTS),
                    draw_category(seed, "city2", n, CITY_ENDS))
    zip_code = F.lpad((F.pmod(_u(seed, "zip", n), F.lit(99000)) + 1000).cast("string"), 5, "0")
    location = F.concat(
        (F.pmod(_u(seed, "place_no", n), F.lit(9999)) + 1).cast("string"), F.lit(" "),
        draw_category(seed, "place", n, STREET_NAMES), F.lit(" Way\n"),
        draw_category(seed, "place_city", n, CITY_PARTS), F.lit("ton"))
    party = draw_weighted_party(seed, n, p_rep)
    return rows.select(
        unique_voter_id(n).alias("voter_id"),
        _voting_time(seed, n, day).alias("voting_time"),
        draw_category(seed, "first", n, FIRST_NAMES).alias("first_name"),
        draw_category(seed, "last", n, LAST_NAMES).alias("last_name"),
        street.alias("street"), city.alias("city"), F.col("state"), zip_code.alias("zip_code"),
        draw_birth_date(seed, n, day).alias("birth_date"),
        draw_category(seed, "gender", n, ["Male", "Female"]).alias("gender"),
        F.lit(voting_date).alias("voting_date"), location.alias("voting_location"),
        F.lit(ELECTION_TYPE).alias("election_type"), F.lit(ELECTION_YEAR).alias("election_year"),
        F.lit("Yes").alias("vote_valid"), party.alias("party"),
        # Store document id: 24 hex digits from the batch-wide row number.
        F.lpad(F.hex(n), 24, "0").alias("_id"))


def nest_generated(flat: DataFrame) -> DataFrame:
    """Generated flat rows in the stored nested layout."""
    return flat.select("_id", "voting_time", *nest_columns())


GENERATED_COLUMNS = ["voter_id", "voting_time", "first_name", "last_name", "street", "city",
                     "state", "zip_code", "birth_date", "gender", "voting_date",
                     "voting_location", "election_type", "election_year", "vote_valid", "party"]
