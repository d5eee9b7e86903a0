"""Reports that take a ``Shop`` and return a DataFrame, with monetary values as exact decimals."""
