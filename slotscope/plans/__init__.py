"""Folder-level jobs: (spark, folder) -> DataFrame for every query."""
