"""DataFrame -> DataFrame operators. Each composes with ``DataFrame.transform``."""
