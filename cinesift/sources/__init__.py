"""Readers for raw inputs and writers for stored tables."""
