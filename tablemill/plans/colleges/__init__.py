"""College statistics: CSV ingestion, column profiling, linear models and correlations."""
