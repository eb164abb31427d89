"""Runnable jobs: read the input tables from a folder, compose operators, write and publish."""
