"""Readers for input tables and logs, and storage for result tables and fitted models."""
