"""Machine learning models for scoring, segmentation and forecasting."""
