"""Train, save and compare models that predict units sold."""
