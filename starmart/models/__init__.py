"""Models trained on warehouse data. Predictive models use a time-based holdout for evaluation."""
