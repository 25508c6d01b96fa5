"""Feature encoding, class balancing, training and scoring for churn models."""
