"""Library tests. The TEST_DATA_DIR environment variable points to the sample tables."""
