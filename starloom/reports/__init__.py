"""Standard reports, dashboard datasets and the denormalized view for SQL users."""
