"""Readers and writers: raw LIBSVM and tab-separated text to tables and back."""
