"""The jobs: ingest, loads, fact rollups, refreshes and reports."""
