"""Readers and writers for tagged dumps, paper CSV files and stored tables."""
