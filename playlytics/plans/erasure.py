"""Erase everything held on users who ask for it, from every store, and account for it.

Stores spell a user's id differently: in lower case, with white space around it or with a
suffix after a space.  Requests and rows are compared by ``user_key``, which undoes that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.functions import cut_key
from playlytics.operators.id_repair import folded
from playlytics.plans.workspace import stored

# Where a row names its user, if not in a column user_id: a raw line begins with the id.
USER_ID = {"mobile_lines": "substring_index(line, ',', 1)"}


def user_key(c: Column | str) -> Column:
    """An id without white space at its ends, cut at its first space, with a to z in upper case."""
    return cut_key(folded(c))


def erase_users(stores: dict[str, DataFrame], requests: DataFrame, path: str) -> DataFrame:
    """Write each store without the rows of requested users to ``path/<store>``; the given tables stay as they are.

    ``requests`` has a column ``user_id``; blank ids are no request, and rows without an id stay.
    Returns ``store, user_key, n_erased`` for every store and requested user, also where nothing
    was found.
    """
    # Stored, so that adaptive execution can split a heavy user's rows in the joins.
    keys = stored(requests.select(user_key("user_id").alias("user_key")).filter("user_key != ''").distinct(), "erasure_requests")
    erased = []
    for name, rows in stores.items():
        own = user_key(F.expr(USER_ID.get(name, "user_id")))
        rows.join(keys, own == keys.user_key, "left_anti").write.parquet(f"{path}/{name}")
        found = rows.select(own.alias("user_key")).join(keys, "user_key", "left_semi")
        erased.append(found.groupBy(F.lit(name).alias("store"), "user_key").agg(F.count("*").alias("n")))
    asked = keys.select(F.explode(F.array(*map(F.lit, stores))).alias("store"), "user_key")
    counts = stored(reduce(DataFrame.union, erased), "erasure_counts")
    return asked.join(counts, ["store", "user_key"], "left").select("store", "user_key", F.coalesce("n", F.lit(0)).alias("n_erased"))
