"""Data import and export: topic messages, CSV dumps and the denormalized export."""
