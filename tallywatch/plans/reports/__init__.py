"""Aggregated alert and activity reports for investigators and risk managers."""
