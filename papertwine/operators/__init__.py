"""DataFrame operators: blocking, matching, evaluation and entity resolution."""
