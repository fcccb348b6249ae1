"""Derive run status, progress and outcomes from run events."""
