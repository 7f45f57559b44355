"""Risk model scoring, persistence and training."""
