"""Physical plan checks for scalability: column pruning, predicate pushdown and no Cartesian products."""

import re

import pytest

from airstats.catalog import QUERIES
from airstats.operators.daily_stats import compute_daily_counts
from airstats.session import using_settings
from airstats.sources.flight_files import read_flight_files
from airstats.workspace import BROADCAST_BYTES_SETTING
from tests.support import FLIGHT_HEADER, assert_rows, get_physical_plan, write_files

STATS_INPUT_COLUMNS = "flightdate origin cancelled diverted depdel15"

# For each query: the flight columns it may scan and its maximum number of shuffles.
PLAN_BUDGETS = {
    "airport_daily_stats": (STATS_INPUT_COLUMNS, 2),
    "recent_airport_days": (STATS_INPUT_COLUMNS, 1),
    "flight_flags": (f"record_id {STATS_INPUT_COLUMNS}", 0),
    "batch_control_totals": (STATS_INPUT_COLUMNS, 2),
    "airport_period_rollup": (STATS_INPUT_COLUMNS, 2),
    "network_daily_summary": (STATS_INPUT_COLUMNS, 2),
    "rolling_week_rates": (STATS_INPUT_COLUMNS, 2),
    "disruption_streaks": (STATS_INPUT_COLUMNS, 2),
    "unusual_airport_days": (STATS_INPUT_COLUMNS, 2),
    "year_over_year": ("flightdate origin cancelled depdel15", 1),
    "cancellation_spikes": ("flightdate origin cancelled", 2),
    "worst_airports_by_month": ("flightdate origin depdel15", 2),
    "approx_delay_quantiles": ("flightdate origin dep_delay", 1),
    "reporting_lateness": ("record_id flightdate airline reported_at", 3),
    "route_reliability": ("origin dest arr_delay cancelled diverted depdel15", 2),
    "departure_congestion": ("record_id origin sched_dep depdel15", 4),
}


def get_scanned_columns(plan):
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def count_shuffles(plan):
    return len(re.findall(r"\(\d+\) Exchange", plan))


@pytest.mark.parametrize("name", PLAN_BUDGETS)
def test_plan_has_single_pruned_scan_bounded_shuffles_and_no_python_udfs(
    spark, awkward_snapshot, name
):
    columns, max_shuffles = PLAN_BUDGETS[name]
    plan = get_physical_plan(QUERIES[name](spark, awkward_snapshot))
    assert get_scanned_columns(plan) == [columns.split()]
    assert count_shuffles(plan) <= max_shuffles
    assert not re.search("Join|CartesianProduct|Python|SinglePartition", plan)


def test_year_range_filter_is_pushed_down(spark, awkward_snapshot):
    plan = get_physical_plan(QUERIES["year_over_year"](spark, awkward_snapshot))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(flightdate,2019-01-01\)", plan
    )


def test_multi_file_input_is_partially_aggregated_before_shuffle(spark, tmp_path):
    files = {
        f"{i}.csv": [f"Remark,{FLIGHT_HEADER}", "x,2019-01-01,AAA,0,0,1"]
        for i in range(20)
    }
    files["other.csv"] = ["Remark,Origin,FlightDate", "x,AAA,2019-01-01"]
    low_broadcast_limit_conf = {
        BROADCAST_BYTES_SETTING: "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with using_settings(spark, low_broadcast_limit_conf):
        counts_df = compute_daily_counts(
            read_flight_files(spark, write_files(tmp_path, files))
        )
        plan = get_physical_plan(counts_df)
        assert count_shuffles(plan) == 1
        assert get_scanned_columns(plan).count(["value"]) == 1 and not re.search(
            "Python|Arrow", plan
        )
        assert_rows(counts_df.select("total_flights", "total_delays"), [(21, 20)])
