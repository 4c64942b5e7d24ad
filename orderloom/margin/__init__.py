"""Feature engineering, scoring and reporting for order line contribution margin ("cm")."""
