"""Models for duplicate account detection, customer segmentation and demand forecasting."""
