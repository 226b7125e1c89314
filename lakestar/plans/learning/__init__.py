"""Machine learning models trained on warehouse data to complement the rule-based logic."""
