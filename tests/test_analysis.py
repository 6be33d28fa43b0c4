"""Analyses of revenue, cards and odd lines against values worked out by hand, on made-up lines."""

import datetime as dt

import pytest

from rows import star, values

D = dt.date


def line(month, amount, revenue, day=5, **more):
    return {"reporting_date": D(2023, month, day), "settlement_amount": amount, "interchange_revenue": revenue, **more}


def test_forecast_beats_repeating_the_last_month(spark, small_tables):
    from settlestar.plans import entrypoints

    rows = entrypoints.merchant_revenue_forecast(spark, small_tables).collect()
    real = {(r["merchant_name"], r["year"] * 12 + r["month"]): float(r["actual_revenue"]) for r in rows if r["actual_revenue"] is not None}
    first = min(t for _, t in real)
    ours = sum((r["forecast_revenue"] - real[k]) ** 2 for r in rows if (k := (r["merchant_name"], r["year"] * 12 + r["month"])) in real and k[1] > first)
    last = sum((real.get((name, t - 1), 0.0) - value) ** 2 for (name, t), value in real.items() if t > first)
    assert ours <= 0.8 * last
