"""Training, persistence, scoring and explanation of the failure classifiers and the anomaly detector."""
