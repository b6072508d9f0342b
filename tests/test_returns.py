"""Returns, the market summary, the close panel and the index on hand-made quotes."""

from __future__ import annotations

import datetime as dt

import pytest

from tickwright.operators import returns
from tickwright.schema import QUOTE_SCHEMA

D = dt.date


@pytest.fixture()
def quotes(spark):
    # Made up for the tests: repeats, two closes on a day, a year's turn, gaps of 365 and 366 days.
    closes = [
        (D(2019, 12, 30), "A", 10.0), (D(2019, 12, 30), "A ", 10.0), (D(2020, 1, 2), "A", 10.0), (D(2020, 1, 2), "A", 12.0),
        (D(2020, 1, 3), "A", None), (D(2020, 1, 6), "A", 0.0), (D(2021, 1, 1), "A", 22.0), (D(2022, 1, 2), "A", 11.0),
        (D(2020, 1, 2), "B", 5.0), (D(2020, 1, 6), "B", 5.0), (None, "B", 9.0),
    ]
    names = QUOTE_SCHEMA.fieldNames()
    row = {"GROUPE": "1", "VALEUR": "N", "QUANTITE_NEGOCIEE": 3, "NB_TRANSACTION": 1, "CAPITAUX": 2.0}
    rows = [row | {"SEANCE": d, "CODE": c, "CLOTURE": p} for d, c, p in closes]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], QUOTE_SCHEMA)


def test_returns_cross_years_but_not_long_gaps(quotes):
    got = {(r.CODE, r.SEANCE): round(r.change, 9) for r in returns.session_returns(quotes).collect()}
    assert got == {("A", D(2020, 1, 2)): 0.1, ("A", D(2021, 1, 1)): 1.0, ("B", D(2020, 1, 6)): 0.0}
    profile = {(r.CODE, r.ANNEE): r for r in returns.daily_return_profile(quotes).collect()}
    assert profile["A", 2020].volatility is None and profile["A", 2020].returns == 1


def test_market_summary_counts_repeats_once(quotes):
    days = {r.SEANCE: r for r in returns.daily_market_summary(quotes).collect()}
    first, second = days[D(2019, 12, 30)], days[D(2020, 1, 2)]
    assert (first.quoted, first.volume, first.turnover, first.mean_return, first.risers) == (1, 3, 2.0, None, 0)
    assert (second.quoted, second.traded, second.risers, second.fallers, second.unchanged, second.volume) == (2, 2, 1, 0, 0, 9)


def test_closes_are_carried_for_a_year_at_most(quotes):
    panel = {(r.CODE, r.SEANCE): (r.close, r.close_date, r.carried) for r in returns.gapless_close_panel(quotes).collect()}
    assert panel["A", D(2020, 1, 6)] == (11.0, D(2020, 1, 2), True)
    assert panel["A", D(2022, 1, 2)] == (11.0, D(2022, 1, 2), False)
    assert panel["B", D(2020, 1, 3)] == (5.0, D(2020, 1, 2), True)
    assert ("B", D(2021, 1, 1)) not in panel and len(panel) == 9


def test_the_index_starts_again_after_a_long_gap(quotes):
    days = returns.market_price_index(returns.daily_market_summary(quotes)).sort("SEANCE").collect()
    got = [(r.SEANCE, round(r.index_value, 6), r.base_date, round(r.peak, 6)) for r in days]
    first = D(2019, 12, 30)
    assert got == [
        (first, 100.0, first, 100.0), (D(2020, 1, 2), 110.0, first, 110.0), (D(2020, 1, 3), 110.0, first, 110.0),
        (D(2020, 1, 6), 110.0, first, 110.0), (D(2021, 1, 1), 220.0, first, 220.0), (D(2022, 1, 2), 100.0, D(2022, 1, 2), 100.0),
    ]


def test_no_quotes_give_no_rows(quotes):
    none = quotes.limit(0)
    summary = returns.daily_market_summary(none)
    for table in (returns.daily_return_profile(none), summary, returns.gapless_close_panel(none), returns.market_price_index(summary)):
        assert table.count() == 0
