"""Reference SQL of the queries, for DuckDB over the stored tables.

Each ``<query>.sql`` file states in plain SQL what the query of the same name
returns, over views named like the stored tables. The tests run both and compare. Means use the same
order-independent formulas as the Spark code, so both engines agree to the bit.
"""

from __future__ import annotations

from importlib import resources


# Queries that return exactly what another query returns, and share its SQL.
SAME_AS = {
    "sort_by_spread": "station_spread_ranking",
    "top_k_stations": "top5_temperature_changes",
    "top_station_detail": "top5_station_detail",
    "export_station_detail": "top5_station_detail",
    "yearly_mean": "yearly_means",
    "stamp_quality": "yearly_means",
    "write_yearly_partitioned": "yearly_means",
    "scan_partitioned_csv": "yearly_means",
    "first_per_station": "trend_line_data",
    "yearly_mean_range": "change_bar_data",
    "write_station_csv": "export_station_csv",
    "scan_observations_csv": "export_station_csv",
    "write_cleaned_csv": "clean_observations",
    "union_station_tables": "clean_observations",
}


def oracle_queries() -> dict[str, str]:
    """Every reference query by name."""
    folder = resources.files(__name__)
    own = {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
    shared = {name: own[base] for name, base in SAME_AS.items()}
    return {**own, **shared}
