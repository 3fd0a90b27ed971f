"""Statistical models for link scoring, fuel classification and emissions estimation."""
