"""Every report with reference SQL returns exactly what the SQL states, in DuckDB,
over the smallest tables and over the copy with NULLs, repeats and repeated keys."""

import os

import pytest

from compare import diff, duck_rows, duckdb_connection, spark_rows
from settlestar.plans import entrypoints
from settlestar.plans.reference_sql import BY_QUERY

# Money computed in floating point, in another order of adding up.
PLACES = {"revenue_change_bridge": 4}
ORDERED = {"kpi_top_merchants", "kpi_interchange_rate", "kpi_merchant_rank"}


def _folders():
    root = os.environ["TEST_DATA_DIR"]
    out = [f"{root}/sf0.001"]
    if os.path.isdir(f"{root}/odd"):
        out.append(f"{root}/odd")
    return out


@pytest.mark.parametrize("folder", _folders(), ids=lambda p: p.rsplit("/", 1)[-1])
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_reference_sql(spark, folder, name):
    df = getattr(entrypoints, name)(spark, folder)
    con = duckdb_connection(folder)
    cols, expected = duck_rows(con, BY_QUERY[name], PLACES.get(name, 9))
    assert df.columns == cols
    assert diff(spark_rows(df, PLACES.get(name, 9)), expected, ordered=name in ORDERED) == ""
