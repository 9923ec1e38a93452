"""Models for segmentation, churn, forecasts, recommendations, categories and record linkage."""
