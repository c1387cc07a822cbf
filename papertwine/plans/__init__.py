"""File-to-file batch jobs built from the sources and operators."""
