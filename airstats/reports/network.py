"""Graph analysis of the airport network: centrality, connected components and reachability."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstats.functions.flags import is_cancelled, is_delayed
from airstats.functions.times import month_start
from airstats.operators.components import connected_components
from airstats.operators.daily_stats import airport_date_keys, filter_valid_airport_date
from airstats.operators.graph import propagate_min_values
from airstats.operators.joins import lookup_join
from airstats.operators.pagerank import page_rank
from airstats.operators.records import all_not_null
from airstats.session import get_shuffle_partitions
from airstats.workspace import materialize

# Correlations this close to zero are rounding noise.
_CORRELATION_EPSILON = 1e-9


def _operated_flight_edges(flights: DataFrame) -> DataFrame:
    """Return non-cancelled flights as graph edges, excluding self-loops."""
    operated_flights = flights.filter(
        (F.col("origin") != F.col("dest")) & ~is_cancelled(flights)
    )
    return operated_flights.withColumnsRenamed({"origin": "node", "dest": "target"})


def find_busiest_airport(flights: DataFrame) -> str | None:
    """Return the origin with the most rows, breaking ties by smallest code, or None if there are no origins."""
    flight_counts = flights.filter(all_not_null("origin")).groupBy("origin").count()
    busiest = flight_counts.orderBy(F.desc("count"), "origin").first()
    return busiest[0] if busiest else None


def compute_airport_importance(flights: DataFrame) -> DataFrame:
    """Compute each airport's PageRank, weighting routes by their number of operated flights."""
    edges = (
        _operated_flight_edges(flights)
        .groupBy("node", "target")
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    return page_rank(edges).withColumnRenamed("node", "airport")


def find_monthly_components(flights: DataFrame) -> DataFrame:
    """Find the connected components of each month's graph of operated flights."""
    edges = (
        _operated_flight_edges(flights)
        .filter(all_not_null("flightdate"))
        .withColumn("month", month_start("flightdate"))
    )
    return connected_components(edges, ["month"]).withColumnRenamed("node", "airport")


def find_shortest_routes(flights: DataFrame, hub: str | None) -> DataFrame:
    """Compute shortest path lengths, in legs and in miles, from ``hub`` to every reachable airport."""
    routes = (
        _operated_flight_edges(flights)
        .filter(F.col("distance") > 0)
        .groupBy("node", "target")
    )
    edges = materialize(routes.agg(F.min("distance").alias("miles")))
    initial_state = flights.sparkSession.range(
        int(hub is not None), numPartitions=1
    ).select(
        F.lit(hub).cast("string").alias("node"),
        F.lit(0).alias("fewest_legs"),
        F.lit(0).cast("long").alias("fewest_miles"),
    )
    messages = {
        "fewest_legs": F.col("fewest_legs") + 1,
        "fewest_miles": F.col("fewest_miles") + F.col("miles"),
    }
    reachable = propagate_min_values(edges.frame, initial_state, messages)
    edges.discard()
    # A hub with no usable flights isn't in the graph, but is still reachable from itself.
    return (
        reachable.filter(F.col("node") != hub)
        .unionByName(initial_state)
        .withColumnRenamed("node", "airport")
    )


def find_earliest_arrivals(
    flights: DataFrame, hub: str | None, min_transfer: timedelta = timedelta(minutes=45)
) -> DataFrame:
    """Find the earliest arrival from ``hub`` per day and airport, with at least ``min_transfer`` between legs.

    Only the earliest arrival at an airport affects onward legs, so each iteration keeps one row per day
    and airport. This avoids joining flights to all their possible connections.
    """
    timetable = (
        _operated_flight_edges(flights)
        .filter(all_not_null("flightdate") & (F.col("sched_arr") > F.col("sched_dep")))
        .groupBy(
            F.col("flightdate").alias("date"),
            "node",
            "target",
            (F.col("sched_dep") - min_transfer).alias("due"),
        )
        .agg(F.min("sched_arr").alias("lands"))
    )
    # Sort by date so that scans can skip the blocks of days that have already converged.
    edges = materialize(timetable.sortWithinPartitions("date"))
    hub_edges = edges.frame.filter(F.col("node") == hub)
    initial_state = hub_edges.groupBy("date", "node").agg(
        F.min("due").alias("earliest_arrival")
    )
    can_connect = F.col("earliest_arrival") <= F.col("due")
    reachable = propagate_min_values(
        edges.frame,
        initial_state,
        {"earliest_arrival": F.when(can_connect, F.col("lands"))},
        day="date",
    )
    edges.discard()
    return reachable.filter(F.col("node") != hub).withColumnRenamed("node", "airport")


def compute_delay_correlations(flights: DataFrame, min_days: int = 10) -> DataFrame:
    """Compute the Pearson correlation of daily delay rates for each pair of airports linked by a flight.

    Only linked airports are paired, so the cost scales with the number of routes times the number of days.
    """
    pair_keys = ["airport_a", "airport_b"]
    airport_pairs = materialize(
        flights.filter(F.col("origin") != F.col("dest"))
        .select(
            F.least("origin", "dest").alias("airport_a"),
            F.greatest("origin", "dest").alias("airport_b"),
        )
        .distinct()
    ).frame
    daily_groups = filter_valid_airport_date(flights).groupBy(*airport_date_keys())
    daily_rates = materialize(
        daily_groups.agg(F.avg(is_delayed(flights).cast("int")).alias("share"))
    )

    # Repartition first: the join fans each pair out to one row per day, which Spark can't estimate from input size.
    partitioned_pairs = airport_pairs.repartition(
        get_shuffle_partitions(flights.sparkSession), *pair_keys
    )
    with_rate_a = lookup_join(
        partitioned_pairs.withColumn("airport", F.col("airport_a")),
        daily_rates,
        ["airport"],
    )
    keyed_by_airport_b = with_rate_a.select(
        *pair_keys,
        "date",
        F.col("share").alias("share_a"),
        F.col("airport_b").alias("airport")
    )
    paired_rates = lookup_join(keyed_by_airport_b, daily_rates, ["airport", "date"])

    rate_a, rate_b = F.col("share_a"), F.col("share")
    pearson = F.try_divide(
        F.covar_pop(rate_a, rate_b), F.stddev_pop(rate_a) * F.stddev_pop(rate_b)
    )
    correlation = F.when(F.abs(pearson) <= _CORRELATION_EPSILON, 0.0).otherwise(pearson)
    both_vary = (F.min(rate_a) < F.max(rate_a)) & (F.min(rate_b) < F.max(rate_b))
    return (
        paired_rates.groupBy(*pair_keys)
        .agg(
            F.count(F.lit(1)).alias("shared_days"),
            F.when(both_vary, correlation).alias("correlation"),
        )
        .filter(F.col("shared_days") >= min_days)
    )
