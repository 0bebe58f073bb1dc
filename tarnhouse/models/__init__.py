"""Forecasting, clustering and prediction models trained on the cleaned data. All results are reproducible."""
