"""Spark ML models over the chart history: matching, forecasting and clustering."""
