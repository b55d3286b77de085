"""Runnable jobs: each reads the raw input tables of one folder and returns a DataFrame."""
