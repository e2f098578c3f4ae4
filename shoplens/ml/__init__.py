"""Training, tuning, feature ranking and scoring for models that predict units sold."""
