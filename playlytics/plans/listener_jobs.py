"""Jobs on royalties, accounts, repaired ids and lookups, reach and demand over a stored data set.

They use corrected-profile plays (all times in milliseconds) unless they say otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.operators import accounts, co_listening, forecast, gap_fill, hourly, id_repair, royalties
from playlytics.operators.duplicates import dedupe_plays
from playlytics.operators.enrich import enrich_plays
from playlytics.operators.lookups import CurrentLookups
from playlytics.operators.reach import rolling_reach
from playlytics.plans.inputs import current_lookups, enriched_corrected, judged, plays
from playlytics.plans.stores import add_to_reach, close_statements
from playlytics.plans.workspace import fresh_subdir, stored
from playlytics.profile import CORRECTED
from playlytics.sources.feeds import PLAY_COLUMNS
from playlytics.sources.tables import LOOKUP_TABLES, read_table

REACH_SPANS = (7, 28)  # days: a rolling week and month


def listener_centric_royalties_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Royalty shares per artist when every listener's payment follows their own listening."""
    return royalties.listener_centric_royalties(enriched_corrected(spark, base_dir))


def royalty_statements_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close the statement of every month with arrivals, and return what is stored."""
    return close_statements(spark, fresh_subdir(spark, "royalty_statements"), royalties.royalty_statements(enriched_corrected(spark, base_dir)))


def shared_account_signals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts that play several songs at once."""
    return accounts.shared_account_signals(enriched_corrected(spark, base_dir))


def subscribed_by_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every play judged by all subscription intervals its user ever had."""
    history = stored(accounts.subscription_history(read_table(spark, base_dir, "subscriptions")), "subscription_history")
    return accounts.subscribed_by_history(enriched_corrected(spark, base_dir), history)


def misspelled_id_repairs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repair misspelled ids of plays as given, store the plays, and return the repairs."""
    lookups = current_lookups(spark, base_dir)
    known = stored(id_repair.known_ids(lookups.station_geo, lookups.song_artist, lookups.per_user()), "known_ids")
    given = plays(spark, base_dir).select(*PLAY_COLUMNS)
    repairs = stored(id_repair.misspelled_id_repairs(given, known), "id_repairs")
    id_repair.repair_ids(given, repairs).write.parquet(fresh_subdir(spark, "repaired_plays"))
    return repairs


def rolling_station_reach_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct listeners per station in every rolling week and month, from stored day summaries."""
    return rolling_reach(add_to_reach(spark, fresh_subdir(spark, "station_reach"), enriched_corrected(spark, base_dir)), REACH_SPANS)


def station_hourly_plays_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly plays per station, late ones included and told apart."""
    return hourly.station_hourly_plays(judged(spark, base_dir, CORRECTED))


def artist_pair_lift_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artist pairs that listeners share more often than chance explains."""
    return co_listening.artist_pair_lift(judged(spark, base_dir, CORRECTED))


def lookup_gap_fill_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill lookup gaps from plays as given: write the new load, store all plays enriched with it, return the fills."""
    given, loads = plays(spark, base_dir), {name: read_table(spark, base_dir, name) for name in LOOKUP_TABLES}
    fills = stored(gap_fill.lookup_gap_fills(dedupe_plays(given), loads["station_geo"], loads["song_artist"]), "lookup_gap_fills")
    newest = max(rows.agg(F.max("load_id")).first()[0] or 0 for rows in loads.values())
    for kind, (_, _, lookup) in gap_fill.GAP_KINDS.items():
        loads[lookup] = loads[lookup].unionByName(stored(gap_fill.fills_as_load(fills, kind, newest + 1), f"{lookup}_load"))
    lookups = CurrentLookups.from_loads(**loads).stored(fresh_subdir(spark, "filled_lookups"))
    enrich_plays(given, lookups).write.parquet(fresh_subdir(spark, "filled_plays"))
    return fills.drop("stored_key")


def station_demand_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plays per station and day for the coming two weeks, and the same forecast for the last two."""
    return forecast.station_demand_forecast(stored(forecast.station_days(enriched_corrected(spark, base_dir)), "station_days"))
