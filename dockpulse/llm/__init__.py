"""Operators that turn raw text, pages and vectors into model training data."""
