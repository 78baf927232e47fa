"""Complete analyses over the ledger: metrics, reports, breakdowns, prediction, ingest and the dashboard."""
