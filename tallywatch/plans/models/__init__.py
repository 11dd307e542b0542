"""Features, scores, weights and rules learned from transaction data."""
