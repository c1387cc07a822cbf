"""Column expressions for text processing, similarity measures and safe arithmetic."""
