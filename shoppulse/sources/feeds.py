"""Definitions of the six text feeds, and parsing of their lines into typed rows.

A line is split at every separator; quoting is not supported. Fields are trimmed and extra ones
ignored. A malformed line is rejected with the first reason that applies: ``too_few_fields``,
``bad_number`` (an invalid id) or ``bad_time``.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    lit,
    nullif,
    size,
    split,
    when,
)

from shoppulse.functions.text import (
    epoch_time,
    parse_integer,
    parse_log_timestamp,
    trimmed,
)

TOO_FEW_FIELDS = "too_few_fields"
BAD_NUMBER = "bad_number"
BAD_TIME = "bad_time"


@dataclass(frozen=True)
class Field:
    """One field of a line. ``complaint``, if set, is the reject reason when ``read`` gives null."""

    name: str
    read: Callable[[Column], Column] = trimmed
    complaint: str | None = None


@dataclass(frozen=True)
class Feed:
    """A line format. ``None`` in ``layout`` marks an unused field."""

    name: str
    layout: tuple[Field | None, ...]
    separator: str = ","

    @property
    def fields(self) -> dict[int, Field]:
        """The fields in use, by their position in the line."""
        return {position: field for position, field in enumerate(self.layout) if field}

    @property
    def columns(self) -> list[str]:
        """The names of the typed columns, with ``ts`` last."""
        return [field.name for field in self.fields.values() if field.name != "ts"] + [
            "ts"
        ]


def _id_field(name: str, data_type: str = "bigint") -> Field:
    return Field(name, lambda text: parse_integer(text, data_type), BAD_NUMBER)


def build_access_feed(time_zone: str = "UTC") -> Feed:
    """Build the feed for a web server access log with timestamps in ``time_zone``."""
    ts_field = Field("ts", lambda text: parse_log_timestamp(text, time_zone), BAD_TIME)
    layout = (
        Field("ip"),
        Field("user_id"),
        None,
        ts_field,
        None,
        Field("method"),
        Field("url"),
    )
    return Feed("access", layout, separator=" ")


_TIME = Field("ts", epoch_time, BAD_TIME)
_OPTIONAL_TX_ID = Field("tx_id", lambda text: nullif(trimmed(text), lit("")))

BEHAVIOR = Feed(
    "behavior",
    (
        _id_field("user_id"),
        _id_field("item_id"),
        _id_field("category_id", "int"),
        Field("behavior"),
        _TIME,
    ),
)
ACCESS = build_access_feed()
AD_CLICK = Feed(
    "ad_click",
    (_id_field("user_id"), _id_field("ad_id"), Field("province"), Field("city"), _TIME),
)
LOGIN = Feed("login", (_id_field("user_id"), Field("ip"), Field("event_type"), _TIME))
ORDER = Feed(
    "order", (_id_field("order_id"), Field("event_type"), _OPTIONAL_TX_ID, _TIME)
)
RECEIPT = Feed("receipt", (Field("tx_id"), Field("pay_channel"), _TIME))

FEEDS = {
    feed.name: feed for feed in (BEHAVIOR, ACCESS, AD_CLICK, LOGIN, ORDER, RECEIPT)
}


def parse(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse the ``line`` column of a batch or streaming DataFrame into exactly one row per line.

    Adds ``feed``, the feed's columns and ``reject_reason``. A well-formed line has null in ``line``
    and ``reject_reason``; a malformed one keeps its text and has null in the feed's columns.
    """
    parts = col("_parts")
    split_df = lines_df.withColumn(
        "_parts", split("line", feed.separator, len(feed.layout) + 1)
    )
    typed_df = split_df.withColumns(
        {
            field.name: field.read(get(parts, position))
            for position, field in feed.fields.items()
        }
    )

    reject_reason = when(
        parts.isNull() | (size(parts) < len(feed.layout)), TOO_FEW_FIELDS
    )
    for reason_code in (BAD_NUMBER, BAD_TIME):
        for field in feed.fields.values():
            if field.complaint == reason_code:
                reject_reason = reject_reason.when(
                    col(field.name).isNull(), reason_code
                )

    # The explode blocks predicate pushdown. Without it, Spark would inline all the parsing
    # expressions into every downstream filter.
    return typed_df.withColumn("reject_reason", explode(array(reject_reason))).select(
        lit(feed.name).alias("feed"),
        *(column for column in lines_df.columns if column != "line"),
        *(when(~_is_malformed(), col(column)).alias(column) for column in feed.columns),
        when(_is_malformed(), col("line")).alias("line"),
        "reject_reason",
    )


def parse_all(lines_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Parse and union the lines of several feeds. The ``feed`` column identifies the source."""
    parsed_dfs = (parse(lines_df, feed) for feed, lines_df in lines_by_feed.items())
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        parsed_dfs,
    )


def select_well_formed(parsed_df: DataFrame) -> DataFrame:
    """Return the rows that parsed successfully."""
    return parsed_df.filter(~_is_malformed()).drop("line", "reject_reason")


def select_malformed(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their original text and reject reason."""
    return parsed_df.filter(_is_malformed()).select(
        "feed", "seq", "line", "reject_reason"
    )


def _is_malformed() -> Column:
    return col("reject_reason").isNotNull()
