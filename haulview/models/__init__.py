"""Predictive models trained on historical requests, and anomaly ranking for trips."""
