"""The named reports, grouped by subject, plus audits, suites and the dashboard refresh.

- :mod:`~ledgerlens.plans.exploration` -- profiles, distributions, ranges, KPIs, lists
- :mod:`~ledgerlens.plans.trends` -- calendar KPIs, growth, running totals, seasonality
- :mod:`~ledgerlens.plans.customers` -- profiles, segments, ranking, shares, retention
- :mod:`~ledgerlens.plans.products` -- scorecards, extremes, shares, trend, margins
- :mod:`~ledgerlens.plans.quality` -- key and duplicate audits, sketched KPIs, reconciliation
- :mod:`~ledgerlens.plans.suites` -- report suites written as tables, dashboard refresh
"""
