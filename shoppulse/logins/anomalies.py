"""Score logins by how much they deviate from the account's history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    get,
    greatest,
    lit,
    log,
    map_from_arrays,
    when,
)

from shoppulse.functions.conditions import is_non_empty
from shoppulse.functions.time import hour_of_day
from shoppulse.logins.failures import filter_valid_attempts, is_failure, is_success
from shoppulse.operators.ordered import (
    Fold,
    by_event_time,
    with_prior_aggregates,
    total,
)
from shoppulse.plans.lineage import materialize

# Pseudocount of logins for an IP address that the account has never used.
_NEW_ADDRESS_WEIGHT = 0.5


def compute_anomaly_scores(logins: DataFrame, smoothing: float = 10.0) -> DataFrame:
    """Return one row per attempt, with surprisal scores for its IP address, hour and failure.

    Surprisal is the negative log of a probability estimated only from the account's prior
    attempts; ``anomaly_score`` is the sum of the three. IP and hour frequencies count only
    successes, so an attacker cannot poison them with failed attempts. Hour and failure rates are
    smoothed toward the global baselines, which are weighted as ``smoothing`` logins.
    """
    events = filter_valid_attempts(logins).withColumn("hour", hour_of_day("ts"))
    global_hour_shares, global_failure_rate = _compute_global_baselines(events)
    with_history = _with_prior_attempt_counts(events)

    def smooth_rate(count_col: str, total_col: str, prior: Column | float) -> Column:
        return (col(count_col) + smoothing * lit(prior)) / (col(total_col) + smoothing)

    ip_prob = greatest("from_here", lit(_NEW_ADDRESS_WEIGHT)) / (
        col("successes") + _NEW_ADDRESS_WEIGHT
    )
    hour_prob = smooth_rate(
        "at_this_hour", "successes", get(lit(global_hour_shares), "hour")
    )
    failure_prob = smooth_rate("failures", "tries", global_failure_rate)
    surprisals = {
        "address_surprise": _surprisal(ip_prob, is_non_empty("ip")),
        "hour_surprise": _surprisal(hour_prob, lit(True)),
        "failure_surprise": _surprisal(failure_prob, is_failure()),
    }
    return with_history.withColumns(surprisals).select(
        "seq",
        "user_id",
        "ip",
        "event_type",
        "ts",
        *surprisals,
        sum(col(name) for name in surprisals).alias("anomaly_score"),
    )


def _with_prior_attempt_counts(events: DataFrame) -> DataFrame:
    """Add counts of the account's prior attempts: overall, for this IP and for this hour of day.

    Each attempt is exploded to one row per scope, so a single ordered scan computes all three.
    """
    scope_values = array(lit(""), "ip", col("hour").cast("string"))
    scope_map = map_from_arrays(lit(["account", "address", "hour"]), scope_values)
    prior_counts = with_prior_aggregates(
        materialize(events.select("*", explode(scope_map).alias("scope", "value"))),
        ["user_id", "scope", "value"],
        by_event_time(),
        tries=total(lit(1)),
        failures=_count(is_failure()),
        successes=_count(is_success()),
    )

    def get_scope_count(scope: str, count_col: str) -> Column:
        return F.max(when(col("scope") == scope, col(count_col)))

    return prior_counts.groupBy(events.columns).agg(
        *(
            get_scope_count("account", name).alias(name)
            for name in ("tries", "failures", "successes")
        ),
        get_scope_count("address", "successes").alias("from_here"),
        get_scope_count("hour", "successes").alias("at_this_hour"),
    )


def _compute_global_baselines(events: DataFrame) -> tuple[list[float], float]:
    """Return the distribution of successes by hour of day and the overall failure rate."""
    hourly_counts = events.groupBy("hour").agg(
        F.count("*").alias("tries"),
        count_if(is_failure()).alias("failures"),
        count_if(is_success()).alias("successes"),
    )
    rows = hourly_counts.collect()
    successes = dict.fromkeys(range(24), 1) | {
        row.hour: row.successes + 1 for row in rows
    }
    failure_rate = (sum(row.failures for row in rows) + 1) / (
        sum(row.tries for row in rows) + 2
    )
    return [
        count / sum(successes.values()) for count in successes.values()
    ], failure_rate


def _count(condition: Column) -> Fold:
    return total(condition.cast("int"))


def _surprisal(probability: Column, condition: Column) -> Column:
    return when(condition, log(1 / probability)).otherwise(0.0)
