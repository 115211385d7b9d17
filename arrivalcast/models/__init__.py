"""Regression models: feature encoding, training, cross-validation, persistence and explainability."""
