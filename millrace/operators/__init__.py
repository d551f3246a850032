"""DataFrame-to-DataFrame operators. They take column names, never table paths."""
