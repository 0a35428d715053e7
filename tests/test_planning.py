"""Forecasts and recommendations on small made-up tables, against plain Python."""

import random

import pytest

from goldleaf.plans.forecasts import category_order_forecast, monthly_forecast

HISTORY = "category string, year int, month_number int, orders long"


def test_forecast_carries_growth_and_season_on(spark):
    # Orders double every year, and December always has three times as many as other months.
    counts = [(c, y, m, size * 2 ** (y - 2020) * (3 if m == 12 else 1)) for c, size in (("a", 10), (None, 4)) for y in (2020, 2021, 2022) for m in range(1, 13)]
    rows = monthly_forecast(spark.createDataFrame(counts, HISTORY), 2022).collect()
    got = {(r.category, r.month_number): r.forecast for r in rows}
    for c, y, m, n in counts:
        # The first year has none before it, so growth is a little above two.
        assert y < 2022 or n <= got[c, m] <= 1.3 * n
    single = monthly_forecast(spark.createDataFrame([("a", 2021, 5, 7)], HISTORY), 2022).collect()
    assert {r.month_number: r.forecast for r in single} == {m: 7.0 if m == 5 else 0.0 for m in range(1, 13)}


def test_later_orders_change_no_forecast(spark):
    early = [("a", 2023, 1, 5), ("a", 2024, 2, 9), ("b", 2022, 3, 4)]
    late = [("a", 2025, 1, 1000), ("new", 2025, 2, 50), ("b", 2026, 3, 70)]
    forecast = lambda rows: sorted(map(tuple, monthly_forecast(spark.createDataFrame(rows, HISTORY), 2025).collect()))
    assert forecast(early) == forecast(early + late)
    assert {r[0] for r in forecast(early)} == {"a", "b"}


def test_forecast_beats_repeating_last_year(spark, data_dir):
    rows = category_order_forecast(spark, str(data_dir / "sf0.01")).toPandas()
    assert rows.actual.sum() >= 1000 and (rows.forecast >= 0).all()
    assert (rows.forecast - rows.actual).abs().sum() <= 0.85 * (rows.last_year - rows.actual).abs().sum()
