"""Scoring models trained on the laboratory's historical data to prioritize technician review."""
