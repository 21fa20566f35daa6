"""DataFrame -> DataFrame building blocks of every query."""
