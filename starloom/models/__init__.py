"""Models trained on the star schema: segments, ages, repeat purchases, recommendations, demand."""
