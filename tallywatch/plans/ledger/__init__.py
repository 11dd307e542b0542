"""Account balance reconstruction, reconciliation and monthly statements."""
