"""Models trained on the curated tables. Each uses only data from before its cutoff."""
