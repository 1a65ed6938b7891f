"""Operators that turn web crawls and documents into training data for language models."""
