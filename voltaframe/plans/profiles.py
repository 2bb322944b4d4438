"""The two cleaning profiles as data: sort orders, output names, headers and titles.

The typed profile reads columns by name and drops rows with unreadable values;
the positional profile reads fields by index, keeps quotes in keys, drops rows
missing population, and stops on a value that does not parse. Both share every
aggregation; they differ in the orders and layouts below.
"""

from __future__ import annotations

from voltaframe.operators.grouping import (
    RESULT_AGE_BIN,
    RESULT_BUILDING_TYPE,
    RESULT_COMMUNITY,
    RESULTS,
    sort_term,
)

# Sort order of each result; every order ends with the key so positions are total.
TYPED_ORDER = {
    RESULT_COMMUNITY: [sort_term("kwh", ascending=False), sort_term("group_key")],
    RESULT_AGE_BIN: [sort_term("age_bin")],
    RESULT_BUILDING_TYPE: [sort_term("kwh", ascending=False), sort_term("group_key")],
}
POSITIONAL_ORDER = {
    RESULT_COMMUNITY: [sort_term("group_key", ascending=False)],
    RESULT_AGE_BIN: [sort_term("age_bin")],
    RESULT_BUILDING_TYPE: [sort_term("group_key")],
}

# Output folder names of the typed CSVs, the positional part folders and CSV files.
TYPED_FOLDERS = {
    RESULT_COMMUNITY: "avg_usage_by_community_local",
    RESULT_AGE_BIN: "age_energy_correlation_local",
    RESULT_BUILDING_TYPE: "usage_by_building_type_local",
}
POSITIONAL_NAMES = {
    RESULT_COMMUNITY: "avg_usage_by_community_rdd",
    RESULT_AGE_BIN: "age_energy_correlation_rdd",
    RESULT_BUILDING_TYPE: "usage_by_building_type_and_population_rdd",
}

# Header lines of the result files.
TYPED_HEADERS = {
    RESULT_COMMUNITY: ["COMMUNITY AREA NAME", "avg_kwh", "avg_therms"],
    RESULT_AGE_BIN: ["age_bin", "avg_kwh", "avg_therms"],
    RESULT_BUILDING_TYPE: ["BUILDING TYPE", "total_kwh", "total_therms"],
}
POSITIONAL_HEADERS = {
    RESULT_COMMUNITY: ["COMMUNITY AREA NAME", "avg_kwh", "avg_therms"],
    RESULT_AGE_BIN: ["age_bin", "avg_kwh", "avg_therms"],
    RESULT_BUILDING_TYPE: ["BUILDING TYPE", "total_population", "total_kwh", "total_therms"],
}

# Section titles of the text reports.
TYPED_TITLES = {
    RESULT_COMMUNITY: "Average Energy Usage by Community Area:",
    RESULT_AGE_BIN: "Energy Usage by Building Age (Binned):",
    RESULT_BUILDING_TYPE: "Energy Usage by Building Type:",
}
POSITIONAL_TITLES = {
    RESULT_COMMUNITY: "Average Energy Usage by Community Area (RDD):",
    RESULT_AGE_BIN: "Energy Usage by Building Age (Binned) (RDD):",
    RESULT_BUILDING_TYPE: "Total Energy Usage by Building Type (RDD):",
}

TYPED_REPORT = "analysis_results.txt"
POSITIONAL_REPORT = "analysis_results_rdd.txt"

__all__ = [
    "POSITIONAL_HEADERS",
    "POSITIONAL_NAMES",
    "POSITIONAL_ORDER",
    "POSITIONAL_REPORT",
    "POSITIONAL_TITLES",
    "RESULTS",
    "TYPED_FOLDERS",
    "TYPED_HEADERS",
    "TYPED_ORDER",
    "TYPED_REPORT",
    "TYPED_TITLES",
]
