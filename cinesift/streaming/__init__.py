"""Restartable streaming loads."""
