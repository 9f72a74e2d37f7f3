"""Feature engineering, classifier training, scoring and model selection."""
