"""Incremental loads that apply deliveries without rebuilding tables or changing their keys.

Every job is idempotent by delivery name: rerunning it with the same name, after either a failure
or a success, never applies the delivery twice.
"""
