"""Graph-based fraud detection across customers, accounts and merchants."""
