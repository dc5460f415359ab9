"""Operators that turn raw text documents into training data for language models."""
