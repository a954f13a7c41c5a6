"""Build dimensions and facts from raw exports and persist them as a star schema."""
