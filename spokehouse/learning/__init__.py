"""Forecasting, risk scoring and segmentation. Features are built with DataFrames and models are fitted with Spark ML."""
