"""Clustering, repurchase, recommendation and forecasting models trained on the star schema."""
