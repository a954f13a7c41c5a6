"""Product analytics: attributes, seasonality, best sellers and market basket analysis."""
