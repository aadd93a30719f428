"""Relational operators of the telemetry jobs, each a DataFrame transform."""
