"""DataFrame -> DataFrame building blocks of the quote jobs."""
