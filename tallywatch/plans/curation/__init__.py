"""Curation of the raw tables: cleaning, merging, versioning and compaction."""
