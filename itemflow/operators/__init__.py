"""DataFrame -> DataFrame building blocks; compose them with ``DataFrame.transform``."""
