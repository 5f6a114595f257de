"""Regressors, neighbour search, ensembles and tuning."""
