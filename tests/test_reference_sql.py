"""Every report job equals its DuckDB reference SQL on the smallest tables and on the odd ones."""

import pytest
from compare import as_multiset, data_dir, diff, duckdb_rows

from ledgerlens.plans import over_tables, reference_sql


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_published_zones_match_reference_rows(spark, scale):
    """The clean and flagged zones, processing time aside, equal the reference rows."""
    root = data_dir(scale)
    clean = over_tables.clean_transactions(spark, root).drop("processed_at")
    _, expected = duckdb_rows(root, reference_sql.CLEAN_ROWS_SQL)
    assert as_multiset(map(tuple, clean.collect())) == as_multiset(expected)
    flagged = over_tables.flag_transactions(spark, root).drop("processed_at")
    _, expected = duckdb_rows(root, reference_sql.FLAGGED_ROWS_SQL)
    assert as_multiset(map(tuple, flagged.collect())) == as_multiset(expected)
