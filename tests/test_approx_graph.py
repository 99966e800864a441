"""Approximate aggregates stay within their stated error; communities and artist pairs are exact."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from playlytics.operators import analytics_sql as S
from playlytics.plans import analytics_jobs as J
from tests.oracle import DATA_SETS, assert_same, duckdb_rows


@pytest.mark.parametrize("data_set", sorted(DATA_SETS))
def test_artist_co_listening_is_exact(spark, data_set):
    base = DATA_SETS[data_set]
    assert_same(J.artist_co_listening_job(spark, base), base, S.ARTIST_CO_LISTENING_SQL, ordered=True)


@pytest.mark.parametrize("data_set", sorted(DATA_SETS))
def test_similar_artists_is_exact(spark, data_set):
    base = DATA_SETS[data_set]
    assert_same(J.similar_artists_job(spark, base), base, S.SIMILAR_ARTISTS_SQL)


@pytest.mark.parametrize(
    "job,exact_sql,key",
    [
        (J.approx_station_reach_job, S.APPROX_STATION_REACH_EXACT_SQL, "station_id"),
        (J.approx_daily_active_users_job, S.APPROX_DAILY_ACTIVE_USERS_EXACT_SQL, "day"),
    ],
)
@pytest.mark.parametrize("data_set", sorted(DATA_SETS))
def test_distinct_estimates_within_five_percent(spark, data_set, job, exact_sql, key):
    base = DATA_SETS[data_set]
    got = {r[key]: r["n_users_est"] for r in job(spark, base).collect()}
    exact = dict(duckdb_rows(base, exact_sql))
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def _rank_ok(values: list[int], q: float, chosen: int) -> bool:
    """``chosen`` is a value whose rank span lies within 0.01 n + 1 of ceil(q n)."""
    ordered = sorted(values)
    n = len(ordered)
    if chosen not in ordered:
        return False
    first = ordered.index(chosen) + 1
    last = n - ordered[::-1].index(chosen)
    target = math.ceil(q * n)
    slack = 0.01 * n + 1
    return first - slack <= target <= last + slack


@pytest.mark.parametrize("data_set", sorted(DATA_SETS))
def test_song_duration_quantiles_within_rank_error(spark, data_set):
    base = DATA_SETS[data_set]
    durations = defaultdict(list)
    for song, d in duckdb_rows(base, S.SONG_DURATIONS_SQL):
        durations[song].append(d)
    rows = J.approx_song_duration_quantiles_job(spark, base).collect()
    assert {r.song_id for r in rows} == set(durations)
    for r in rows:
        assert r.n_plays == len(durations[r.song_id])
        assert _rank_ok(durations[r.song_id], 0.5, r.p50_ms)
        assert _rank_ok(durations[r.song_id], 0.9, r.p90_ms)


@pytest.mark.parametrize("data_set", sorted(DATA_SETS))
def test_user_listening_quantiles_within_rank_error(spark, data_set):
    base = DATA_SETS[data_set]
    totals = [t for _, t in duckdb_rows(base, S.USER_TOTALS_SQL)]
    rows = J.approx_user_listening_quantiles_job(spark, base).collect()
    assert sorted(r.q for r in rows) == [0.25, 0.5, 0.75, 0.9, 0.99]
    for r in rows:
        assert r.n_users == len(totals)
        assert _rank_ok(totals, r.q, r.value_ms)


FOLLOW_LISTS_SQL = """
SELECT split_part(user_id, ' ', 1) AS k, arg_max(artist_ids, {'s': user_id, 'l': load_id, 'n': line_no})
FROM user_artists GROUP BY 1
"""


@pytest.mark.parametrize("data_set", sorted(DATA_SETS))
def test_listener_communities_match_union_find(spark, data_set):
    base = DATA_SETS[data_set]
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    users = set()
    for user, artists in duckdb_rows(base, FOLLOW_LISTS_SQL):
        pieces = [a for a in artists.split("&") if a != ""]
        if not pieces:
            continue
        users.add(user)
        parent.setdefault(("u", user), ("u", user))
        for a in pieces:
            parent.setdefault(("a", a), ("a", a))
            ru, ra = find(("u", user)), find(("a", a))
            if ru != ra:
                parent[ra] = ru
    members = defaultdict(list)
    for u in users:
        members[find(("u", u))].append(u)
    want = {u: (min(m), len(m)) for m in members.values() for u in m}
    got = {r.user_id: (r.community, r.community_size) for r in J.listener_communities_job(spark, base).collect()}
    assert got == want


def test_listener_communities_on_a_long_chain(spark):
    from playlytics.operators.graph import listener_communities
    from playlytics.operators.lookups import follows_current

    n = 40
    # Made-up follow lists: U00 - A00 - U01 - A01 - ... a chain of 40 users, plus a
    # separate pair, a user with an empty list and one with separators only.
    rows = [(f"U{i:02d}", f"A{i:02d}&A{i + 1:02d}" if i < n - 1 else f"A{i:02d}", 1, i) for i in range(n)]
    rows[0] = ("U00", "A00&A01&", 1, 0)
    rows += [("X1", "B1", 1, 100), ("X2", "B1&&", 1, 101), ("Y", "", 1, 102), ("Z", "&&", 1, 103)]
    df = spark.createDataFrame(rows, "user_id string, artist_ids string, load_id bigint, line_no bigint")
    got = {r.user_id: (r.community, r.community_size) for r in listener_communities(follows_current(df)).collect()}
    want = {f"U{i:02d}": ("U00", n) for i in range(n)} | {"X1": ("X1", 2), "X2": ("X1", 2)}
    assert got == want


def test_components_of_chains_and_stars(spark):
    from playlytics.operators.graph import component_labels

    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (200, 201)]
    labels = {r["node"]: r["label"] for r in component_labels(spark.createDataFrame(edges, "a long, b long")).collect()}
    groups = [{labels[n] for n in nodes} for nodes in (range(41), range(100, 130), (200, 201))]
    assert all(len(g) == 1 for g in groups) and len(set.union(*groups)) == 3
