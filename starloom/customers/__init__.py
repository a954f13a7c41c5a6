"""Customer analytics by age cohort: retention, purchase frequency, baskets, channels, membership."""
