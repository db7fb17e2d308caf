"""Preparing text for training language models: cleaning, deduplication, mixing and packing."""
