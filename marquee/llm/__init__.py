"""Operators that prepare large text collections for training models:
filtering, near-duplicate search, tokenising and clean-up."""
