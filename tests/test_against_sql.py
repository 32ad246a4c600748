"""Jobs compared with independent DuckDB statements of their results."""

from __future__ import annotations

import pytest

from shoplens.plans import cluster, metrics
from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark

# Metric reports whose metrics only occur in the larger tables.
LARGE_CASES = [
    (metrics.restart_increase, metrics.RESTART_INCREASE_SQL),
    (metrics.memory_percent, metrics.MEMORY_PERCENT_SQL),
    (metrics.largest_relations, metrics.LARGEST_RELATIONS_SQL),
    (metrics.db_health_ratios, metrics.DB_HEALTH_RATIOS_SQL),
    (metrics.filesystem_usage, metrics.FILESYSTEM_USAGE_SQL),
    (metrics.growth_rate, metrics.GROWTH_RATE_SQL),
]


@pytest.mark.parametrize("job,sql", LARGE_CASES, ids=[c[0].__name__ for c in LARGE_CASES])
def test_metric_reports_match_sql_on_large_tables(spark, data_root, job, sql):
    import os
    folder = os.path.join(data_root, "sf0.1")
    assert_same(rows_of_spark(job(spark, folder)), rows_of_duck(duck(folder), sql))
