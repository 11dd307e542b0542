"""Alerts on behaviour that the standard rules do not detect."""
