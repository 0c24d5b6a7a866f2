"""Runnable jobs: each reads the tables under a data root and returns its result.

Every job takes ``(spark, root)``, where ``root`` is the folder holding
``ballots.parquet``, ``ballot_feed.parquet`` and the lookup tables.  Jobs that
write result tables take ``out`` (a folder on shared storage); by default a new
folder under the output root of :mod:`ballotspark.session` is used for the run.
What a job writes is read back and returned, so the returned DataFrame is the
stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotspark.functions.ballot import is_valid
from ballotspark.operators import flatten
from ballotspark.plans import (
    apportionment, ballot_store, bursts, certification, demographics, double_voters, electoral, forecast, history, publish,
    quality, results, secret_ballot, storage, store_comparison, timeline,
)
from ballotspark.plans import estimates
from ballotspark.plans import feed as feed_plans
from ballotspark.plans import generate as gen
from ballotspark.operators.reuse import materialize
from ballotspark.schema import BALLOT_SCHEMA, ELECTORS_SCHEMA, RESULTS_SCHEMA
from ballotspark.session import fresh_folder
from ballotspark.sources.sinks import append_table, overwrite_table
from ballotspark.sources.tables import (
    StoredTable, read_ballots, read_feed, read_if_written, read_table, table_path,
)


def _out(spark: SparkSession, out: str | None, kind: str) -> str:
    return out.rstrip("/") if out else fresh_folder(spark, kind)


# ---------------------------------------------------------------- results
def state_winners(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-state winners, written as the ``election_results`` table."""
    winners = results.state_winners(read_ballots(spark, root))
    return overwrite_table(winners, _out(spark, out, "state-winners") + "/election_results")


def vote_tally(spark: SparkSession, root: str) -> DataFrame:
    """Valid ballots per exact (state, party), the base tally."""
    return results.vote_tally(read_ballots(spark, root))


def state_vote_totals(spark: SparkSession, root: str) -> DataFrame:
    """Valid ballots per exact state."""
    return results.state_vote_totals(read_ballots(spark, root))


def state_party_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Every party ranked within its state with a deterministic tie order."""
    return results.state_party_ranking(read_ballots(spark, root))


def state_vote_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each party's valid votes and share within its state."""
    return results.state_vote_shares(read_ballots(spark, root))


def state_margins(spark: SparkSession, root: str) -> DataFrame:
    """Winner, runner-up and winning margin per state."""
    return results.state_margins(read_ballots(spark, root))


def recount_states(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """States whose winning margin is under half a point."""
    return results.recount_states(read_ballots(spark, root), threshold)


def valid_ballots(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows whose validity flag is exactly Yes, with the result fields."""
    return results.valid_ballots(read_ballots(spark, root))


def flatten_ballots(spark: SparkSession, root: str) -> DataFrame:
    """The nested fields results use as flat columns."""
    return results.flatten_ballots(read_ballots(spark, root))


def invalid_ballot_rate(spark: SparkSession, root: str) -> DataFrame:
    """Rejected and unrecognised validity flags per state."""
    return results.invalid_ballot_rate(read_ballots(spark, root))


def national_popular_vote(spark: SparkSession, root: str) -> DataFrame:
    """Valid votes and share per party nationally."""
    return results.national_popular_vote(read_ballots(spark, root))


def results_as_of(spark: SparkSession, root: str, cutoff: str = results.DEFAULT_CUTOFF) -> DataFrame:
    """State winners counting only ballots cast before a cutoff."""
    return results.results_as_of(read_ballots(spark, root), cutoff)


def top_cities_by_ballots(spark: SparkSession, root: str) -> DataFrame:
    """Five home cities with most valid ballots per state."""
    return results.top_cities_by_ballots(read_ballots(spark, root))


def early_vote_split(spark: SparkSession, root: str) -> DataFrame:
    """Early versus election-day ballots and Democrat shares per state."""
    return results.early_vote_split(read_ballots(spark, root))


def ballot_count_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Valid ballots by state, gender and party with subtotals."""
    return results.ballot_count_rollup(read_ballots(spark, root))


# ----------------------------------------------------------- demographics
def voter_ages(spark: SparkSession, root: str) -> DataFrame:
    """Parsed dates and the days-over-365 age of each ballot."""
    return demographics.voter_ages(read_ballots(spark, root))


def avg_age_by_state_party(spark: SparkSession, root: str) -> DataFrame:
    """Mean age per state and party over all ballots."""
    return demographics.avg_age_by_state_party(read_ballots(spark, root))


def national_avg_age(spark: SparkSession, root: str) -> DataFrame:
    """Mean age over all ballots, one row."""
    return demographics.national_avg_age(read_ballots(spark, root))


def avg_age_all_voters(spark: SparkSession, root: str) -> DataFrame:
    """The same mean under its own table name."""
    return demographics.avg_age_all_voters(read_ballots(spark, root))


def gender_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each gender within each state."""
    return demographics.gender_share_by_state(read_ballots(spark, root))


def gender_share_total(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each gender overall."""
    return demographics.gender_share_total(read_ballots(spark, root))


def age_band_party_share(spark: SparkSession, root: str) -> DataFrame:
    """Valid votes and share per party within age bands."""
    return demographics.age_band_party_share(read_ballots(spark, root))


def gender_gap_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Democrat share among women and men and the gap."""
    return demographics.gender_gap_by_state(read_ballots(spark, root))


def age_quartiles_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Exact age quartiles per state from the age histogram."""
    return demographics.age_quartiles_by_state(read_ballots(spark, root))


def approx_age_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based median and 90th percentile age per state."""
    return demographics.approx_age_quantiles(read_ballots(spark, root))


# -------------------------------------------------------------- electoral
def _electors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "electors")


def electoral_totals(spark: SparkSession, root: str) -> DataFrame:
    """Winner-take-all electors from the recorded state winners."""
    return electoral.electoral_totals_from_ballots(read_ballots(spark, root), _electors(spark, root))


def electoral_totals_tiebreak(spark: SparkSession, root: str) -> DataFrame:
    """Electors with tied states going to the national winner."""
    return electoral.electoral_totals_tiebreak(read_ballots(spark, root), _electors(spark, root))


def state_elector_awards(spark: SparkSession, root: str) -> DataFrame:
    """Per elector state, leaders, tie flag and awarded party."""
    return electoral.state_elector_awards(read_ballots(spark, root), _electors(spark, root))


def national_winner(spark: SparkSession, root: str) -> DataFrame:
    """Party with most valid votes over elector states."""
    return electoral.national_winner(read_ballots(spark, root), _electors(spark, root))


def tied_states(spark: SparkSession, root: str) -> DataFrame:
    """States whose top count is shared, with the tied parties."""
    return electoral.tied_states(read_ballots(spark, root))


def elector_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Reconciliation of ballot state names with the elector table."""
    return electoral.elector_coverage(read_ballots(spark, root), _electors(spark, root))


def popular_vs_electoral(spark: SparkSession, root: str) -> DataFrame:
    """Popular vote beside electors won per party."""
    return electoral.popular_vs_electoral(read_ballots(spark, root), _electors(spark, root))


def tipping_point_state(spark: SparkSession, root: str) -> DataFrame:
    """The state that carries the elector winner past half."""
    return electoral.tipping_point_state(read_ballots(spark, root), _electors(spark, root))


def uniform_swing_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """Elector totals under uniform swings from -10 to +10."""
    return electoral.uniform_swing_scenarios(read_ballots(spark, root), _electors(spark, root))


def votes_per_elector(spark: SparkSession, root: str) -> DataFrame:
    """Valid ballots per elector and relative weight per state."""
    return electoral.votes_per_elector(read_ballots(spark, root), _electors(spark, root))


# ---------------------------------------------------------------- quality


def _state_codes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "state_codes")


def dedup_ballots(spark: SparkSession, root: str) -> DataFrame:
    """One row per document id."""
    return quality.dedup_ballots(read_ballots(spark, root))


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Document ids stored more than once."""
    return quality.duplicate_documents(read_ballots(spark, root))


def repeat_voters(spark: SparkSession, root: str) -> DataFrame:
    """Voter numbers on several documents, with their states."""
    return quality.repeat_voters(read_ballots(spark, root))


def voter_identity_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Voter numbers whose documents disagree on identity."""
    return quality.voter_identity_conflicts(read_ballots(spark, root))


def state_winners_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """Winners counting each document and voter once."""
    return quality.state_winners_deduplicated(read_ballots(spark, root))


def misspelt_double_voters(spark: SparkSession, root: str) -> DataFrame:
    """Voter numbers that seem to belong to one person, whose name may be misspelt."""
    return double_voters.misspelt_double_voters(read_ballots(spark, root))


def normalize_state_names(spark: SparkSession, root: str) -> DataFrame:
    """Raw state spellings mapped to canonical names."""
    return quality.normalize_state_names(read_ballots(spark, root), _state_codes(spark, root))


def data_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, distinct values and lengths of every field."""
    return quality.data_quality_profile(read_ballots(spark, root))


def electors_check(spark: SparkSession, root: str) -> DataFrame:
    """Five validity checks of the elector table."""
    return quality.electors_check(_electors(spark, root), _state_codes(spark, root))


def validate_ballots(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Check every ballot in one pass and write it once, partitioned by outcome:
    ``checked_ballots/outcome=accepted`` holds the passing ballots unchanged,
    ``outcome=quarantined`` the failing ones with their reasons.  Returns the
    quarantine (``_id``, ``reasons``)."""
    folder = _out(spark, out, "validate")
    checked = quality.check_ballots(read_ballots(spark, root), _state_codes(spark, root))
    stored = overwrite_table(checked, folder + "/checked_ballots", partition_by=["outcome"])
    return stored.where(F.col("outcome") == "quarantined").select("_id", "reasons")


def accepted_ballots(spark: SparkSession, folder: str) -> DataFrame:
    """The accepted table written by :func:`validate_ballots` under ``folder``."""
    stored = spark.read.parquet(folder.rstrip("/") + "/checked_ballots")
    return stored.where(F.col("outcome") == "accepted").drop("reasons", "outcome")


# ---------------------------------------------------------------- timeline
def hourly_ballot_counts(spark: SparkSession, root: str) -> DataFrame:
    """Ballots per state and clock hour."""
    return timeline.hourly_ballot_counts(read_ballots(spark, root))


def polling_place_peak_hour(spark: SparkSession, root: str) -> DataFrame:
    """Busiest hour of every polling place."""
    return timeline.polling_place_peak_hour(read_ballots(spark, root))


def late_ballot_impact(spark: SparkSession, root: str) -> DataFrame:
    """Whether late-recorded ballots change a state's winner."""
    return timeline.late_ballot_impact(read_ballots(spark, root))


def lead_changes(spark: SparkSession, root: str) -> DataFrame:
    """Leader changes per state as ballots are replayed in time order."""
    return timeline.lead_changes(read_ballots(spark, root))


# ---------------------------------------------------------------- publish
def _totals_from_ballots(spark: SparkSession, root: str) -> DataFrame:
    return electoral.electoral_totals_from_ballots(read_ballots(spark, root), _electors(spark, root))


def results_bulletin(spark: SparkSession, root: str, out: str | None = None,
                     template: str = publish.DEFAULT_TEMPLATE) -> DataFrame:
    """The bulletin text from the electoral totals, written as a one-row table."""
    bulletin = publish.results_bulletin(_totals_from_ballots(spark, root), template)
    return overwrite_table(bulletin, _out(spark, out, "bulletin") + "/results_bulletin")


def notification_outbox(spark: SparkSession, root: str, out: str | None = None,
                        sender: str = publish.DEFAULT_SENDER) -> DataFrame:
    """One queued message per recipient with a phone, written as the outbox table."""
    bulletin = publish.results_bulletin(_totals_from_ballots(spark, root))
    outbox = publish.notification_outbox(bulletin, read_table(spark, root, "recipients"), sender)
    return overwrite_table(outbox, _out(spark, out, "outbox") + "/notification_outbox")


def results_map_data(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The table behind the results map, written as ``results_map``."""
    winners = results.state_winners(read_ballots(spark, root))
    data = publish.results_map_data(winners, _state_codes(spark, root))
    return overwrite_table(data, _out(spark, out, "map") + "/results_map")


def attach_state_codes(spark: SparkSession, root: str, on_unknown: str = "error") -> DataFrame:
    """Winners with postal codes; with ``on_unknown="error"`` an unknown state
    name fails the job before anything is returned or written."""
    winners = materialize(results.state_winners(read_ballots(spark, root)))
    codes = _state_codes(spark, root)
    if on_unknown == "error":
        unknown = publish.unknown_states(winners, codes).limit(1).collect()
        if unknown:
            raise ValueError(f"state name without a postal code: {unknown[0]['state']!r}")
    return publish.attach_state_codes(winners, codes, on_unknown)


def known_state_codes(spark: SparkSession, root: str) -> DataFrame:
    """Winners with postal codes; those whose state is spelt in a way the codes lack have none."""
    return attach_state_codes(spark, root, on_unknown="keep")


def publish_results(spark: SparkSession, ballots: StoredTable, election_results: StoredTable) -> DataFrame:
    """The results job: count the ballot store and replace the stored state results."""
    return election_results.overwrite(results.state_winners(ballots.read(spark, BALLOT_SCHEMA)))


def publish_elector_totals(spark: SparkSession, election_results: StoredTable, electors: StoredTable,
                           elector_totals: StoredTable) -> DataFrame:
    """The elector job: elector totals per party from the stored state results alone."""
    winners = election_results.read(spark, RESULTS_SCHEMA)
    return elector_totals.overwrite(electoral.electoral_totals(winners, electors.read(spark, ELECTORS_SCHEMA)))


def electoral_college_report(spark: SparkSession, root: str, out: str | None = None,
                             template: str = publish.DEFAULT_TEMPLATE,
                             sender: str = publish.DEFAULT_SENDER) -> DataFrame:
    """State results -> elector totals (``election_results_out``) -> bulletin
    -> one outbox message per recipient.  Returns the elector totals."""
    folder = _out(spark, out, "electoral-college")
    ballots = StoredTable(table_path(root, "ballots"))
    publish_results(spark, ballots, StoredTable(folder + "/election_results"))
    return _elector_tables(spark, root, folder, template, sender)


def _elector_tables(spark, root, folder, template=publish.DEFAULT_TEMPLATE, sender=publish.DEFAULT_SENDER):
    """Totals, bulletin and outbox from the state results stored in ``folder``."""
    totals = publish_elector_totals(
        spark, StoredTable(folder + "/election_results"), StoredTable(table_path(root, "electors")),
        StoredTable(folder + "/election_results_out"))
    bulletin = overwrite_table(publish.results_bulletin(totals, template), folder + "/results_bulletin")
    overwrite_table(publish.notification_outbox(bulletin, read_table(spark, root, "recipients"), sender,
                                                with_phone_only=False),
                    folder + "/notification_outbox")
    return totals


# ---------------------------------------------------------------- reports
def voter_age_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the three age tables; returns the per-(state, party) table."""
    return _age_tables(materialize(demographics.ballot_cells(read_ballots(spark, root))),
                       _out(spark, out, "age-report"))


def _age_tables(cells: DataFrame, folder: str) -> DataFrame:
    by_party = overwrite_table(demographics.mean_age_of_cells(cells, ["state", "party"], "average_age"),
                               folder + "/avg_age_by_state_and_party")
    national = overwrite_table(demographics.mean_age_of_cells(cells, [], "national_average_age"),
                               folder + "/national_avg_age")
    overwrite_table(national.withColumnRenamed("national_average_age", "average_age_all_voters"),
                    folder + "/avg_age_all_voters")
    return by_party


def gender_share_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the two gender tables; returns the per-state table."""
    return _gender_tables(materialize(demographics.ballot_cells(read_ballots(spark, root))),
                          _out(spark, out, "gender-report"))


def _gender_tables(cells: DataFrame, folder: str) -> DataFrame:
    counts = demographics.gender_counts_of_cells(cells.where(F.col("state").isNotNull()), ["state"])
    by_state = overwrite_table(demographics.gender_shares(counts), folder + "/gender_percentages_by_state")
    overwrite_table(demographics.national_gender_shares(demographics.gender_counts_of_cells(cells, [])),
                    folder + "/gender_percentages_total")
    return by_state


def election_night_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild every result table under ``out``, replacing earlier contents;
    returns one row per table with its row count after the run.  The ballots are
    read once."""
    folder = _out(spark, out, "refresh")
    cells = materialize(demographics.ballot_cells(read_ballots(spark, root)))
    tally = (cells.where(is_valid("vote_valid") & F.col("state").isNotNull())
             .groupBy("state", "party").agg(F.sum("n").alias("votes")))
    winners = overwrite_table(results.winners_from_counts(tally), folder + "/election_results")
    _age_tables(cells, folder)
    _gender_tables(cells, folder)
    _elector_tables(spark, root, folder)
    overwrite_table(publish.results_map_data(winners, _state_codes(spark, root)), folder + "/results_map")
    tables = ["election_results", "avg_age_by_state_and_party", "national_avg_age",
              "avg_age_all_voters", "gender_percentages_by_state", "gender_percentages_total",
              "election_results_out", "results_bulletin", "notification_outbox", "results_map"]
    counts = [(t, spark.read.parquet(f"{folder}/{t}").count()) for t in tables]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def election_night_forecast(spark: SparkSession, root: str, cutoff: str = forecast.CUTOFF, out: str | None = None) -> DataFrame:
    """Each main party's chance of winning any number of electors, from the ballots cast up to ``cutoff``;
    the chances in each state are written as ``state_chances``."""
    standings = forecast.state_standings(read_ballots(spark, root), _electors(spark, root), cutoff)
    chances = overwrite_table(forecast.state_chances(standings), _out(spark, out, "forecast") + "/state_chances")
    return forecast.elector_distribution(chances, _electors(spark, root))


def reapportioned_electors(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Electors per state by the voters on the roll, written as ``new_electors``, and what each party
    would have won with them, written as ``new_elector_totals``."""
    folder = _out(spark, out, "apportionment")
    states = apportionment.reapportion(_electors(spark, root), read_table(spark, root, "registered_voters"))
    decided = overwrite_table(apportionment.with_winners(states, results.state_winners(read_ballots(spark, root))),
                              folder + "/new_electors")
    overwrite_table(apportionment.elector_totals(decided), folder + "/new_elector_totals")
    return decided


def secret_ballot_split(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split the ballots into ``voter_register`` and ``ballot_box``, which nothing links; returns the second."""
    folder = _out(spark, out, "secret-ballot")
    overwrite_table(secret_ballot.voter_register(read_ballots(spark, root)), folder + "/voter_register")
    return secret_ballot.ballot_box(read_ballots(spark, root), folder + "/ballot_box")


def polling_place_bursts(spark: SparkSession, root: str) -> DataFrame:
    """The busiest ten minutes of every polling place and how likely they are by chance."""
    return bursts.polling_place_bursts(read_ballots(spark, root))


# ----------------------------------------------------------- certification
def results_update_report(spark: SparkSession, root: str, election_results: StoredTable) -> DataFrame:
    """Count the ballots with the feed's corrections, replace the stored state results and
    return what changed in each state since they were last published."""
    old = election_results.read(spark, RESULTS_SCHEMA)
    docs = feed_plans.current_documents(read_ballots(spark, root), read_feed(spark, root))
    tally = feed_plans.tally_documents(docs.where(F.col("state").isNotNull()))
    new = materialize(results.winners_from_counts(tally))
    report = materialize(results.compare_results(old, new))     # read before it is replaced
    election_results.overwrite(new)
    return report


def certified_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Certify the corrected ballots: writes ``certified_results``, ``certified_electors`` per
    party and ``rejected_documents`` with their reasons; returns the first."""
    folder = _out(spark, out, "certified")
    docs = feed_plans.current_documents(read_ballots(spark, root), read_feed(spark, root))
    classified = overwrite_table(certification.classify_documents(docs, _state_codes(spark, root)),
                                 folder + "/classified_documents")
    checked = overwrite_table(certification.reject_repeat_voters(classified), folder + "/checked_documents")
    overwrite_table(checked.where(F.col("reason").isNotNull()).select("_id", "reason"),
                    folder + "/rejected_documents")
    certified = overwrite_table(certification.certify(checked.where(F.col("reason").isNull()),
                                                      _electors(spark, root)), folder + "/certified_results")
    overwrite_table(electoral.sum_electors(certified, "party"), folder + "/certified_electors")
    return certified


def race_call_times(spark: SparkSession, root: str) -> DataFrame:
    """When each state, and with it the election, was decided as ballots were cast."""
    return certification.race_call_times(read_ballots(spark, root), _electors(spark, root))


def audit_ballot_draw(spark: SparkSession, root: str, seed: int = 2023) -> DataFrame:
    """The random ballots to check by hand in each state."""
    return certification.audit_ballot_draw(read_ballots(spark, root), seed)


def anonymous_vote_release(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Votes in groups that hide every single vote, written as ``anonymous_votes``."""
    return overwrite_table(certification.anonymous_vote_release(read_ballots(spark, root)),
                           _out(spark, out, "release") + "/anonymous_votes")


# ---------------------------------------------------------------- storage
def ingest_ballot_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append the delivered ballot documents to a ballot store; return the
    store flattened."""
    store = _out(spark, out, "ingest") + "/ballots"
    return storage.ingest_ballot_documents(spark, f"{root.rstrip('/')}/ballots.parquet", store)


def export_ballots_json(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the ballot store as JSON Lines and return it read back, flattened."""
    folder = _out(spark, out, "export") + "/ballots_json"
    return storage.export_ballots_json(read_ballots(spark, root), folder)


def overwrite_result_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the state winners twice to one result table; return what is stored."""
    path = _out(spark, out, "overwrite") + "/election_results"
    return storage.overwrite_result_table(results.state_winners(read_ballots(spark, root)), path)


def nest_ballots(spark: SparkSession, root: str) -> DataFrame:
    """Flatten the stored ballots to 17 columns and nest them back."""
    return flatten.nest_ballots(flatten.flatten_all(read_ballots(spark, root)))


# --------------------------------------------------------------- generate
def generate_ballots(spark: SparkSession, root: str, per_state: int = 60, seed: int = 42,
                     id_offset: int = 0, out: str | None = None, batch_ids: int | None = None) -> DataFrame:
    """Synthetic ballots for every elector state (even odds), appended to a
    ballot store; returns the generated rows read back, flattened."""
    return _generate(spark, root, per_state, seed, id_offset, out, batch_ids, weighted=False)


def generate_weighted_ballots(spark: SparkSession, root: str, per_state: int = 60,
                              seed: int = 42, id_offset: int = 0,
                              out: str | None = None, batch_ids: int | None = None) -> DataFrame:
    """Synthetic ballots whose party follows each state's odds table."""
    return _generate(spark, root, per_state, seed, id_offset, out, batch_ids, weighted=True)


def _generate(spark, root, per_state, seed, id_offset, out, batch_ids, weighted) -> DataFrame:
    odds = read_table(spark, root, "party_odds") if weighted else None
    flat = gen.generate_ballots(_electors(spark, root), per_state, seed, id_offset, odds, batch_ids=batch_ids)
    store = _out(spark, out, "generated") + "/ballots"
    stored = append_table(gen.nest_generated(flat), store)
    return flatten.flatten_all(stored, with_id=False).select(*gen.GENERATED_COLUMNS)


# ------------------------------------------------------------------- feed


def late_feed_records(spark: SparkSession, root: str) -> DataFrame:
    """Feed records arriving over an hour after the vote."""
    return feed_plans.late_feed_records(read_feed(spark, root))


def feed_source_health(spark: SparkSession, root: str) -> DataFrame:
    """Per tabulator, unusable, re-delivered and late records."""
    return feed_plans.feed_source_health(read_feed(spark, root))


def feed_payload_profile(spark: SparkSession, root: str) -> DataFrame:
    """Key paths and JSON kinds of the feed payloads."""
    return feed_plans.feed_payload_profile(read_feed(spark, root))


def feed_correction_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored ballots whose validity or party the feed changed."""
    return feed_plans.feed_correction_audit(read_ballots(spark, root), read_feed(spark, root))


def upsert_feed_corrections(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the feed into the updatable ballot store by document id and return the
    store, flattened.  The first run creates the store from the ballots; later runs
    replace only the parts that the feed touches."""
    path = _out(spark, out, "upsert") + "/ballot_store"
    latest = ballot_store.latest_documents(read_feed(spark, root))
    if ballot_store.read_store(spark, path).isEmpty():
        ballot_store.create_store(read_ballots(spark, root), path, latest)
    else:
        ballot_store.merge_documents(latest, path)
    return flatten.flatten_all(ballot_store.read_store(spark, path))


def ballot_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every version of every ballot with the time it was in force, kept as ``ballot_history``.
    Later runs add only what the feed has brought since."""
    path = _out(spark, out, "history") + "/ballot_history"
    history.update_history(spark, path, read_feed(spark, root), read_ballots(spark, root))
    return history.read_history(spark, path)


def compare_ballot_stores(first: DataFrame, second: DataFrame, summaries: str) -> DataFrame:
    """Ballots that two stores don't hold alike, by way of the summaries kept under ``summaries``.
    A later run rereads only the parts of a store that have changed since."""
    for name, store in (("first", first), ("second", second)):
        store_comparison.summarise_store(store, f"{summaries}/{name}")
    return store_comparison.compare_summaries(first.sparkSession, f"{summaries}/first", f"{summaries}/second")


def merge_feed_into_tally(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keep the stored table ``vote_tally`` current from the feed.

    The first run counts the ballots.  The table notes the last feed offset it
    includes, so each run applies only later records and a rerun changes nothing.
    """
    path = _out(spark, out, "tally") + "/vote_tally"
    ballots, feed = read_ballots(spark, root), read_feed(spark, root)
    stored = read_if_written(spark, path, "state string, party string, votes long, through_offset long")
    known = stored.agg(F.max("through_offset")).first()[0]
    if known is None:
        known, tally = -1, feed_plans.tally_documents(feed_plans.stored_documents(ballots))
    else:
        tally = stored.select("state", "party", "votes")
    newest = feed.agg(F.max("feed_offset")).first()[0]
    if known == -1 or (newest is not None and newest > known):
        # Records that arrive while this runs are left to the next run.
        changes = feed_plans.tally_changes(ballots, feed.where(F.col("feed_offset") <= F.lit(newest)), known)
        updated = feed_plans.apply_tally_changes(tally, changes)
        # Computed in full before the table it is read from is replaced.
        stored = overwrite_table(materialize(updated.withColumn(
            "through_offset", F.lit(newest if newest is not None else known).cast("long"))), path)
    return stored.where(F.col("votes") > 0).select("state", "party", "votes")


# -------------------------------------------------------------- estimates


def approx_distinct_voters(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct voters per state."""
    return estimates.approx_distinct_voters(read_ballots(spark, root))


def sampled_state_shares(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """Democrat share per state from a repeatable 1% sample."""
    return estimates.sampled_state_shares(read_ballots(spark, root), seed)


def win_probability_bootstrap(spark: SparkSession, root: str) -> DataFrame:
    """Chance the Democrat out-polls the Republican under resampling."""
    return estimates.win_probability_bootstrap(read_ballots(spark, root), _electors(spark, root))


def outlier_polling_places(spark: SparkSession, root: str) -> DataFrame:
    """Polling places more than three standard errors from their state."""
    return estimates.outlier_polling_places(read_ballots(spark, root))


def raked_vote_shares(spark: SparkSession, root: str) -> DataFrame:
    """Vote shares reweighted to gender and age-band targets by raking."""
    return estimates.raked_vote_shares(read_ballots(spark, root))


def vote_choice_model(spark: SparkSession, root: str) -> DataFrame:
    """Logistic model of Democrat choice from state, gender and age."""
    return estimates.vote_choice_model(read_ballots(spark, root))


def turnout_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Valid ballots as a share of registered voters."""
    return results.turnout_by_state(read_ballots(spark, root), read_table(spark, root, "registered_voters"))
