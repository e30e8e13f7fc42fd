"""Data quality checks: feed profiling, rejected rows, billing errors and inconsistent names."""
