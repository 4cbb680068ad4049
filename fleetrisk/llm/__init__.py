"""Preparation of training text: cleaning, deduplication, scanning, formatting and mixing."""
