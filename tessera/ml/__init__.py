"""Feature preparation, splits, models and evaluation for the purchase-prediction workload."""
