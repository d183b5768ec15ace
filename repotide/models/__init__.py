"""Prediction, forecasting, clustering and recommendation models trained on activity data."""
