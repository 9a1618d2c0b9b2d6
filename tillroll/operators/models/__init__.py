"""Models for forecasting, recommendations, basket segmentation and the product affinity network."""
