"""Royalties, accounts, repaired ids and reach: against reference SQL, and how their stores grow."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from playlytics.operators import accounts_sql, gap_fill_sql, hourly_sql, id_repair_sql, royalties_sql
from playlytics.operators.accounts import RANGE_MS, shared_account_signals
from playlytics.operators.enrich import ENRICHED_COLUMNS, enrich_plays
from playlytics.operators.id_repair import misspelled_id_repairs, repair_ids
from playlytics.operators.lookups import CurrentLookups
from playlytics.operators.reach import rolling_reach
from playlytics.operators.royalties import royalty_statements
from playlytics.plans import listener_jobs as J
from playlytics.plans.backfill import backfill_plays
from playlytics.plans.inputs import current_lookups, enriched_corrected, plays
from playlytics.plans.named_lookups import load_named_lookup
from playlytics.plans.stores import add_to_reach, close_statements, write_daily_partitions
from playlytics.sources.tables import LOOKUP_TABLES, read_table
from tests.oracle import DATA_SETS, assert_same

BASE = DATA_SETS["sf0.001"]
CASES = [
    (J.listener_centric_royalties_job, royalties_sql.LISTENER_CENTRIC_ROYALTIES_SQL),
    (J.royalty_statements_job, royalties_sql.ROYALTY_STATEMENTS_SQL),
    (J.shared_account_signals_job, accounts_sql.SHARED_ACCOUNT_SIGNALS_SQL),
    (J.subscribed_by_history_job, accounts_sql.SUBSCRIBED_BY_HISTORY_SQL),
    (J.misspelled_id_repairs_job, id_repair_sql.MISSPELLED_ID_REPAIRS_SQL),
    (J.station_hourly_plays_job, hourly_sql.STATION_HOURLY_PLAYS_SQL),
    (J.artist_pair_lift_job, hourly_sql.ARTIST_PAIR_LIFT_SQL),
    (J.lookup_gap_fill_job, gap_fill_sql.LOOKUP_GAP_FILL_SQL),
]


@pytest.mark.parametrize("data_set", sorted(DATA_SETS))
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_set, job, sql):
    assert_same(job(spark, DATA_SETS[data_set]), DATA_SETS[data_set], sql)


def test_overlaps_across_hours(spark):
    hour = RANGE_MS
    # Made-up plays: three at once within the third hour, one that only touches, one resent, one of no length.
    rows = [("u", "a", 0, 4 * hour), ("u", "b", hour, 3 * hour), ("u", "c", 2 * hour + 5, 2 * hour + 9), ("u", "d", 4 * hour, 5 * hour)]
    rows += [rows[0], ("u", "e", 7, 7), ("v", "a", 0, 9), ("v", "b", 9, 20)]
    table = spark.createDataFrame(rows, "user_id string, song_id string, start_ts long, end_ts long").withColumn("is_valid", F.lit(True))
    (got,) = shared_account_signals(table).withColumn("first_peak", F.unix_millis("first_peak")).collect()
    assert tuple(got) == ("u", 3, 2 * hour + 5, 2 * hour, 4)


def test_repaired_plays_need_no_repair(spark):
    known = spark.createDataFrame([("user", "U1"), ("song", "S1"), ("song", "s2"), ("song", "S2"), ("station", "ST1")], "kind string, known_id string")
    given = spark.createDataFrame([(" u1\t", "S2 ", "ST 1"), ("U1", "s1", "st1\n"), ("", "é1", " ")], "user_id string, song_id string, station_id string")
    repairs = misspelled_id_repairs(given, known)
    assert sorted(map(tuple, repairs.collect())) == [("song", "s1", "S1", 1), ("station", "st1\n", "ST1", 1), ("user", " u1\t", "U1", 1)]
    fixed = repair_ids(given, repairs)
    assert misspelled_id_repairs(fixed, known).collect() == []
    assert sorted(map(tuple, fixed.select(*given.columns).collect())) == [("", "é1", " "), ("U1", "S1", "ST1"), ("U1", "S2 ", "ST 1")]


def test_reach_grows_by_arrivals_and_stays_near_the_exact_count(spark, scratch_dir):
    rows = enriched_corrected(spark, BASE)
    middle = F.lit(rows.selectExpr("percentile_approx(unix_millis(arrived_at), 0.5)").first()[0])
    for wave in (F.unix_millis("arrived_at") <= middle, F.unix_millis("arrived_at") > middle):
        summaries = add_to_reach(spark, f"{scratch_dir}/reach", rows.where(wave))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in rolling_reach(summaries, J.REACH_SPANS).collect()}
    played = {(r[0], r[1], r[2]) for r in rows.where("is_valid").selectExpr("station_id", "CAST(start_ts DIV 86400000 AS INT)", "user_id").collect()}
    days = [day for _, day, _ in played]
    exact, everyone = {}, {}
    for station, day, user in played:
        for span in J.REACH_SPANS:
            for last in range(day, min(day + span, max(days) + 1)):
                exact.setdefault((station, last, span), set()).add(user)
                everyone.setdefault((last, span), set()).add(user)
    epoch = {key: (key[1] - dt.date(1970, 1, 1)).days for key in got}
    assert {(key[0], epoch[key], key[2]) for key in got} == set(exact)
    for key, (own, every) in got.items():
        place = (key[0], epoch[key], key[2])
        assert own == pytest.approx(len(exact[place]), rel=0.05) and every == pytest.approx(len(everyone[place[1:]]), rel=0.05)


def test_closed_statements_stay_when_later_months_arrive(spark, scratch_dir):
    rows = enriched_corrected(spark, BASE)
    last = rows.selectExpr("date_trunc('month', max(arrived_at))").first()[0]
    early = rows.where(F.col("arrived_at") < F.lit(last))
    closed = {tuple(r) for r in close_statements(spark, f"{scratch_dir}/statements", royalty_statements(early)).collect()}
    every = {tuple(r) for r in close_statements(spark, f"{scratch_dir}/statements", royalty_statements(rows)).collect()}
    assert closed < every and every == {tuple(r) for r in royalty_statements(rows).collect()}


def test_backfill_leaves_what_enriching_anew_gives(spark, scratch_dir):
    loads = [read_table(spark, BASE, name) for name in LOOKUP_TABLES]
    before = CurrentLookups.from_loads(*(t.where("load_id < 2") for t in loads)).stored(f"{scratch_dir}/before")
    after, store = current_lookups(spark, BASE), f"{scratch_dir}/plays"
    given = plays(spark, BASE)
    write_daily_partitions(enrich_plays(given, before).select(*ENRICHED_COLUMNS), store)

    def stored_plays():
        return spark.read.parquet(store)

    assert backfill_plays(stored_plays(), store, "day", before, after).count() > 0
    want = enrich_plays(given, after).select(*ENRICHED_COLUMNS)
    now = stored_plays().select(*ENRICHED_COLUMNS)
    assert now.count() == want.count() and now.exceptAll(want).count() == 0
    assert backfill_plays(stored_plays(), store, "day", before, after).count() == 0


def test_backfill_reaches_plays_without_a_day(spark, scratch_dir):
    given = plays(spark, BASE).withColumn("start_ts", F.lit(0).cast("bigint"))  # made up: no play has a start
    loads = [read_table(spark, BASE, name) for name in LOOKUP_TABLES]
    before = CurrentLookups.from_loads(*(t.where("load_id < 2") for t in loads)).stored(f"{scratch_dir}/before")
    after, store = current_lookups(spark, BASE), f"{scratch_dir}/plays"
    stored_plays = write_daily_partitions(enrich_plays(given, before).select(*ENRICHED_COLUMNS), store)
    assert backfill_plays(stored_plays, store, "day", before, after).count() > 0
    now = spark.read.schema(stored_plays.schema).parquet(store).select(*ENRICHED_COLUMNS)
    assert now.exceptAll(enrich_plays(given, after).select(*ENRICHED_COLUMNS)).count() == 0


def test_a_load_that_fails_leaves_the_table_as_it_was(spark, scratch_dir):
    store, files = f"{scratch_dir}/store", f"{scratch_dir}/files"

    def write(load, text):
        os.makedirs(f"{files}{load}/load_id={load}")
        with open(f"{files}{load}/load_id={load}/a.txt", "w", encoding="utf-8") as f:
            f.write(text)
        return f"{files}{load}"

    def cells(rows):
        return sorted(map(tuple, rows.collect()))

    # Made-up songs with genre and mood.
    first = cells(load_named_lookup(spark, store, "songs", "Genre,name,Mood,name", write(1, "S1,rock,\nS2,pop,calm,more\nS1,folk,sad\n")))
    assert first == [("S1", "Genre:name", "folk"), ("S1", "Mood:name", "sad"), ("S2", "Genre:name", "pop"), ("S2", "Mood:name", "calm")]
    for bad in ("Genre", "a,b,c", "a,b,c,d,e,f", ""):
        with pytest.raises(ValueError, match="column spec"):
            load_named_lookup(spark, store, "songs", bad, f"{files}1")
    with pytest.raises(Exception, match="short line"):
        load_named_lookup(spark, store, "songs", "Genre,name,Mood,name", write(2, "S1,jazz,new\nS3,short\n"))
    assert cells(load_named_lookup(spark, store, "songs", "Genre,name,Mood,name", f"{files}1")) == first
    assert ("S2", "Mood:name", "calm") in cells(load_named_lookup(spark, store, "songs", "Genre,name,Mood,name", write(3, "S1,jazz,new\n")))
