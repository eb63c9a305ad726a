"""Operators for preparing and scoring text corpora for language models."""
