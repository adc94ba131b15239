"""Query plans: single-period and backfill jobs, reports and result-table writers."""
