"""End-to-end jobs: from the delivered tables to reports, series and chart data."""
