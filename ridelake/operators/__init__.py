"""Reusable DataFrame operators: delivery selection, group metrics, ranking."""
