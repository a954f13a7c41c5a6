"""End-to-end jobs built from the other packages: loads, backfills and report exports."""
