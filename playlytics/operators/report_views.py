"""The five reports as Spark SQL over the enriched-play view.

For users who keep their reports as SQL: register enriched plays as the view
``MusicDataDetailed`` (the report suite does) and run these statements with
``spark.sql``.  They return the same rows as the DataFrame reports in
``reports``; ties are broken by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VIEW = "MusicDataDetailed"

_DURATION = "CASE WHEN end_ts > start_ts THEN end_ts - start_ts ELSE 0 END"

REPORT_SQL = {
    "Top10Stations": f"""
        SELECT station_id AS Station_id, count(DISTINCT user_id) AS total_music_count
        FROM {VIEW} WHERE is_valid AND likes = '1'
        GROUP BY station_id ORDER BY total_music_count DESC, Station_id LIMIT 10""",
    "MusicDurationByUserType": f"""
        SELECT CASE WHEN is_subscribed THEN 'Subscribed' ELSE 'Unsubscribed' END AS User_type,
               sum(end_ts - start_ts) AS total_duration_milliseconds
        FROM {VIEW} WHERE is_valid
        GROUP BY 1 ORDER BY total_duration_milliseconds DESC, User_type""",
    "Top10ConnectedArtists": f"""
        SELECT artist_id AS Artist_id, count(DISTINCT user_id) AS total_music_count
        FROM {VIEW} WHERE is_valid AND is_follower
        GROUP BY artist_id ORDER BY total_music_count DESC, Artist_id LIMIT 10""",
    "Top10SongsHavignMaximumRevenue": f"""
        SELECT song_id AS Songs_id, sum({_DURATION}) AS total_duration_milliseconds
        FROM {VIEW} WHERE is_valid AND (likes = '1' OR end_type = '0')
        GROUP BY song_id ORDER BY total_duration_milliseconds DESC, Songs_id LIMIT 10""",
    "Top10UnsubscribedUsers": f"""
        SELECT user_id AS User_id, sum({_DURATION}) AS total_duration_milliseconds
        FROM {VIEW} WHERE is_valid AND NOT is_subscribed
        GROUP BY user_id ORDER BY total_duration_milliseconds DESC, User_id LIMIT 10""",
}


def report_by_sql(spark: SparkSession, enriched: DataFrame, name: str) -> DataFrame:
    """Register ``enriched`` as the view and run the named report's SQL."""
    enriched.createOrReplaceTempView(VIEW)
    return spark.sql(REPORT_SQL[name])
