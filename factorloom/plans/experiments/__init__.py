"""Logs and predictions of earlier training runs."""
