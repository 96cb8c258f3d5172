"""Spark models for scoring, estimation, forecasting, segmentation and budget allocation."""
