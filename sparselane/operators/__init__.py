"""Operators on sparse examples, matrices, vectors and scored tables."""
