"""Models for customer segmentation, churn, forecasting, recommendations and categorisation."""
