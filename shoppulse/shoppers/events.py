"""Behavior event types and helpers. Types are matched exactly, so ``PV`` is not a view."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoppulse.functions.conditions import all_not_null
from shoppulse.functions.time import MINUTE, utc_day

VIEW = "pv"
CART = "cart"
FAVOURITE = "fav"
BUY = "buy"

# Inactivity longer than this ends a session.
SESSION_GAP = 30 * MINUTE


def behavior_is(*behavior_types: str) -> Column:
    """Return a predicate that matches events of any of the given ``behavior_types``."""
    return col("behavior").isin(*behavior_types)


def views(behaviors: DataFrame, *required_cols: str) -> DataFrame:
    """Return the page views that have no nulls in ``required_cols``."""
    return behaviors.filter(behavior_is(VIEW) & all_not_null(*required_cols))


def last_day(events: DataFrame) -> date:
    """Return the UTC date of the latest event, or 1970-01-01 if there are no events."""
    return events.agg(utc_day(F.max("ts"))).first()[0] or date(1970, 1, 1)
