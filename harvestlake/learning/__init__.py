"""ML models for forecasting, cancellation risk, categorization, segmentation and recommendations."""
