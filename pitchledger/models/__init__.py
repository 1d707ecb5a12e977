"""Models trained on stored matches. Each model is persisted, and predictions are made from the saved copy."""
