"""Scoring and forecasting models, each with a backtest against a simple baseline."""
