"""Spark ML models for risk scoring, propensity scoring and customer segmentation."""
