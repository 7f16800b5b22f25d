"""Report entry points that run on the flight records in a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from airstats.reports import airports, causes, ground, network, routes, sketches
from airstats.sources.snapshot import read_flights
from airstats.workspace import make_scratch_path


def airport_period_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up flight statistics to the month, year, airport and network levels."""
    return airports.compute_period_rollup(read_flights(spark, sf_dir))


def network_daily_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the network by day, including airport shutdowns and the airport with the most cancellations."""
    return airports.summarize_network_by_day(read_flights(spark, sf_dir))


def year_over_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare 2020 with 2019 for each airport and calendar month."""
    return airports.compare_years(read_flights(spark, sf_dir))


def rolling_week_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each airport's rates over a trailing seven-day window."""
    return airports.compute_rolling_rates(read_flights(spark, sf_dir))


def worst_airports_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten airports with the highest departure delay rate in each month."""
    return airports.rank_airports_by_monthly_delay_rate(read_flights(spark, sf_dir))


def disruption_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive high-disruption days at each airport."""
    return airports.find_disruption_streaks(read_flights(spark, sf_dir))


def cancellation_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find days when an airport's cancellation rate far exceeds its baseline over the previous four weeks."""
    return airports.find_cancellation_spikes(read_flights(spark, sf_dir))


def delay_by_hour_and_weekday(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each airport's delay rate by departure hour and day of the week."""
    return airports.pivot_delay_rates(read_flights(spark, sf_dir))


def airline_excess_delays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each airline's actual delays with those expected for its airports and dates."""
    return causes.excess_delays(read_flights(spark, sf_dir))


def departure_congestion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate each airport's delays by the number of other departures within 30 minutes."""
    return causes.compute_congestion(read_flights(spark, sf_dir))


def knock_on_delay_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trace delays that propagate across an aircraft's consecutive legs back to the root flight."""
    return causes.find_delay_chains(read_flights(spark, sf_dir))


def aircraft_turnarounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the delay recovered during turnarounds, by airport and scheduled ground time."""
    return ground.turnarounds(read_flights(spark, sf_dir))


def missed_connections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count scheduled connections per airport and month, and those broken by delays, cancellations or diversions."""
    return ground.count_missed_connections(read_flights(spark, sf_dir))


def route_reliability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-route statistics, including the exact median and 90th percentile of arrival delay."""
    return routes.compute_route_reliability(read_flights(spark, sf_dir))


def wait_after_cancellation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each cancelled flight, return the next operated flight on its route and the wait time."""
    return routes.compute_waits_after_cancellation(read_flights(spark, sf_dir))


def approx_most_delayed_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the routes that account for at least 0.4% of all delayed departures."""
    return routes.find_most_delayed_routes(read_flights(spark, sf_dir))


def linked_airport_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the correlation of daily delay rates between directly connected airports."""
    return network.compute_delay_correlations(read_flights(spark, sf_dir))


def airport_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each airport's traffic-weighted PageRank."""
    return network.compute_airport_importance(read_flights(spark, sf_dir))


def monthly_network_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the connected components of each month's graph of operated flights."""
    return network.find_monthly_components(read_flights(spark, sf_dir))


def shortest_routes_from_hub(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the minimum legs and minimum miles from the busiest airport to every other airport."""
    flights = read_flights(spark, sf_dir)
    return network.find_shortest_routes(flights, network.find_busiest_airport(flights))


def same_day_reach_from_hub(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each day, find the earliest arrival at every airport reachable from the busiest one."""
    flights = read_flights(spark, sf_dir)
    return network.find_earliest_arrivals(
        flights, network.find_busiest_airport(flights)
    )


def approx_distinct_aircraft(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each airport's monthly and overall distinct aircraft counts from stored sketches."""
    aircraft_sketches = sketches.AircraftSketches(
        spark, make_scratch_path(spark, "sketches")
    )
    aircraft_sketches.add(read_flights(spark, sf_dir))
    return aircraft_sketches.estimates()


def approx_delay_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of departure delay per airport and year."""
    return sketches.estimate_delay_quantiles(read_flights(spark, sf_dir))
