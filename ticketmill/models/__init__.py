"""Training, tuning, persistence and inference for the regression models."""
