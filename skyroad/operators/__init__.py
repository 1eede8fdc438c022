"""Generic DataFrame operators: checks, ranking, upserts, dedup and graph labels."""
