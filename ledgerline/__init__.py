"""ledgerline: Spark jobs for campaign-finance and lobbying disclosure exports.

The library loads a bulk export of tab-separated files into typed tables
(repairing and validating dirty rows on the way), and reports on the loaded
filings: calendars, amendment-aware money totals, drill-down by filing or
filer, and audits of loads and memo references.  Every job is a DataFrame
plan that Spark partitions and shuffles; nothing is gathered on the driver.
"""

__all__ = ["session", "tables"]
