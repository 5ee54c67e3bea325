"""Experiment tracking storage: the run ledger, the model registry and the job log."""
