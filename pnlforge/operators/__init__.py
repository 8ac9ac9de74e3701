"""Operators: DataFrame-to-DataFrame steps of the seller finance jobs."""
