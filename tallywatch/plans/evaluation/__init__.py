"""Rule evaluation: anomaly injection, precision and recall, and threshold tuning."""
