"""Lightweight models trained on warehouse data for imputation and capacity planning."""
