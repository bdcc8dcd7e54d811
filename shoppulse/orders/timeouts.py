"""Three rules for deciding whether an order was paid in time. They differ in their edge cases.

=============  ======================  =====================  ===========================
Rule           One row per             Pay at the deadline    Pay before the create
=============  ======================  =====================  ===========================
pattern        create event            timeout                ignored
match          order                   paid late              paid
deadline       order                   paid                   order is not reported
=============  ======================  =====================  ===========================
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from shoppulse.functions.conditions import all_not_null
from shoppulse.functions.time import MINUTE, shift_timestamp
from shoppulse.operators.ordered import event_position
from shoppulse.operators.sequences import match_followed_by
from shoppulse.plans.lineage import materialize
from shoppulse.plans.skew import salted_join

CREATE = "create"
PAY = "pay"
REFUND = "refund"

PAY_TIMEOUT = 15 * MINUTE

# Status messages. Downstream consumers depend on these exact spellings.
PAID = "payed successfully"
PATTERN_TIMEOUT = "timeout"
PAID_LATE = "payed but already timeout"
UNPAID = "order timeout"
PAID_WITHOUT_CREATE = "already payed but not found create log"
PAID_BY_DEADLINE = "order payed successfully"


def is_event(*event_types: str) -> Column:
    """Check whether an order event's type is one of ``event_types``."""
    return col("event_type").isin(*event_types)


def filter_creates_and_pays(events: DataFrame) -> DataFrame:
    """Keep create and pay events with an order ID and a timestamp. The rules ignore all others."""
    return events.filter(all_not_null("order_id", "ts") & is_event(CREATE, PAY))


def aggregate_milestones(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each order's earliest ``create_ts`` and ``pay_ts`` from batch or streaming input.

    ``extra_aggs`` are additional aggregates over the order's create and pay events.
    """
    earliest_times = (
        F.min(when(is_event(event_type), col("ts"))).alias(f"{event_type}_ts")
        for event_type in (CREATE, PAY)
    )
    return (
        filter_creates_and_pays(events)
        .groupBy("order_id")
        .agg(*earliest_times, *extra_aggs)
    )


def first_event_position(*event_types: str) -> Column:
    """Build an aggregate for an order's earliest event-time position among ``event_types``."""
    return F.min(when(is_event(*event_types), event_position()))


def created_first() -> Column:
    """Build an aggregate that checks that no pay event sorts before an order's first create.

    It is false for an order that only has pay events.
    """
    return (
        first_event_position(CREATE)
        .eqNullSafe(first_event_position(CREATE, PAY))
        .alias("created_first")
    )


def evaluate_pattern_rule(
    events: DataFrame, timeout: timedelta = PAY_TIMEOUT
) -> DataFrame:
    """Report for each create event whether the order's next payment came in under ``timeout``."""
    matched = match_followed_by(
        filter_creates_and_pays(events),
        ["order_id"],
        is_event(CREATE),
        is_event(PAY),
        timeout,
    )
    return matched.select(
        "order_id",
        col("seq").alias("create_seq"),
        col("ts").alias("create_ts"),
        col("second_ts").alias("pay_ts"),
        when(all_not_null("second_ts"), PAID)
        .otherwise(PATTERN_TIMEOUT)
        .alias("message"),
    )


def match_message(timeout: timedelta = PAY_TIMEOUT) -> Column:
    """Return the match rule's status message for the output of :func:`aggregate_milestones`."""
    return (
        when(col("create_ts").isNull(), PAID_WITHOUT_CREATE)
        .when(col("pay_ts").isNull(), UNPAID)
        .when(col("pay_ts") < shift_timestamp("create_ts", timeout), PAID)
        .otherwise(PAID_LATE)
    )


def deadline_message(timeout: timedelta = PAY_TIMEOUT) -> Column:
    """Return the deadline rule's status message, or null if the order is not reported.

    Expects the output of :func:`aggregate_milestones` with the :func:`created_first` aggregate.
    """
    is_on_time = col("pay_ts") <= shift_timestamp("create_ts", timeout)
    return when(
        col("created_first"), when(is_on_time, PAID_BY_DEADLINE).otherwise(UNPAID)
    )


def compare_rules(events: DataFrame, timeout: timedelta = PAY_TIMEOUT) -> DataFrame:
    """Evaluate all three rules per order, applying the pattern rule to its first create event."""
    first_create = first_event_position(CREATE).alias("first_create")
    orders = materialize(aggregate_milestones(events, created_first(), first_create))
    payments = materialize(
        filter_creates_and_pays(events).filter(is_event(PAY))["order_id", "ts", "seq"]
    )
    paid_orders = (
        salted_join(payments, orders, ["order_id"])
        .filter(event_position() > col("first_create"))
        .filter(col("ts") < shift_timestamp("create_ts", timeout))
        .select("order_id", lit(PAID).alias("completed"))
        .distinct()
    )
    pattern_message = when(
        all_not_null("create_ts"), coalesce("completed", lit(PATTERN_TIMEOUT))
    )
    return orders.join(paid_orders, "order_id", "left").select(
        "order_id",
        pattern_message.alias("pattern_message"),
        match_message(timeout).alias("match_message"),
        deadline_message(timeout).alias("deadline_message"),
    )
