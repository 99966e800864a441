"""The command line: refresh lookups from load files, then run the report job on feed files."""

from __future__ import annotations

import os

from playlytics.__main__ import main
from playlytics.plans.stores import read_keyed_table


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_refresh_then_report_run(spark, scratch_dir, capsys):
    loads = os.path.join(scratch_dir, "loads")
    # Made-up lookup loads and plays.
    _write(f"{loads}/lookup=station_geo/load_id=1/a.txt", "ST1,X\nST2,Y\n")
    _write(f"{loads}/lookup=song_artist/load_id=1/a.txt", "S1,A1\n")
    _write(f"{loads}/lookup=user_artists/load_id=1/a.txt", "U1,A1&A2\n")
    _write(f"{loads}/lookup=subscriptions/load_id=1/a.txt", "U1,100,200\nU2,,\n")
    _write(f"{loads}/lookup=station_geo/load_id=2/a.txt", "ST1,Z,extra\n")
    web = (
        "<records><record><user_id>U1</user_id><song_id>S1</song_id><artist_id/>"
        "<timestamp>2024-01-01 00:00:00</timestamp><start_ts>2024-01-01 00:00:00</start_ts>"
        "<end_ts>2024-01-01 00:03:00</end_ts><geo_cd/><station_id>ST1</station_id>"
        "<song_end_type>0</song_end_type><like>1</like><dislike/></record>"
        "<record><station_id>ST2</station_id></record></records>"
    )
    _write(os.path.join(scratch_dir, "web", "day1", "node0.xml"), web)
    _write(os.path.join(scratch_dir, "mobile", "day1", "node0.txt"), "U1,S1,A1,1,150,160,,ST2,0,1,0\nbad line\n")
    store = os.path.join(scratch_dir, "store")
    assert main(["refresh-lookups", "--loads", loads, "--store", store]) == 0
    out = os.path.join(scratch_dir, "out")
    code = main(
        ["report-run", "--web", os.path.join(scratch_dir, "web"), "--mobile", os.path.join(scratch_dir, "mobile"),
         "--store", store, "--out", out]
    )
    printed = capsys.readouterr().out
    assert code == 0, printed
    assert "MusicDataAllRecords_" in printed and "\tok\t2" in printed
    assert "plays kept from web\t1" in printed and "plays kept from mobile\t1" in printed
    (stamp,) = os.listdir(out)
    reports = sorted(os.listdir(os.path.join(out, stamp, "reports")))
    assert len(reports) == 6
    export = spark.read.option("header", True).csv(os.path.join(out, stamp, "reports", f"MusicDataAllRecords_{stamp}"))
    rows = sorted((r.User_id, r.modified_Geo_cd, r.modified_Artist_id, r.subscribed, r.isValid) for r in export.collect())
    # The web play resolves geo Z (last write) and artist A1; the mobile play is subscribed (150 in 100..200).
    assert rows == [("U1", "Y", "A1", "1", "1"), ("U1", "Z", "A1", "0", "1")]


def test_refresh_of_a_lookup_of_another_name(spark, scratch_dir):
    # Made-up genres of songs, with two value fields.
    _write(f"{scratch_dir}/loads/lookup=song_genre/load_id=1/a.txt", "S1,rock,live\nS2,pop,\nS1,folk,studio\n")
    store = f"{scratch_dir}/store"
    assert main(["refresh-lookups", "--loads", f"{scratch_dir}/loads", "--store", store, "--lookup", "song_genre=2"]) == 0
    rows = read_keyed_table(spark, store, "song_genre").select("stored_key", "value", "value2").collect()
    assert sorted(map(tuple, rows)) == [("S1", "folk", "studio"), ("S2", "pop", "")]
