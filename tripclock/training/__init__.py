"""Training workflows: model selection, hyperparameter search, and retraining."""
