"""Spark models for forecasting, imputation, early warning, clustering and anomaly detection."""
