"""Song-play analytics on Spark.

Plays arrive from two feeds (web XML records and mobile comma-separated lines)
and are conformed into one typed play table, repaired and flagged against four
keyed lookups (station geo, song artist, followed artists, subscriptions), and
summarised into reports.  Every job is a DataFrame plan; nothing is collected
to the driver.
"""

from playlytics.profile import CORRECTED, FAITHFUL, Profile

__all__ = ["CORRECTED", "FAITHFUL", "Profile"]
