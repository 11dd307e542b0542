"""Score transactions against the standard rules, block lists and table-driven custom rules."""
