"""Batch jobs, grouped by domain.

Each module has DataFrame transformations, which hold the business logic, and `@job` functions
that read the inputs, apply the transformations and write any results that must persist.
"""
