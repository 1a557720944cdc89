"""PySpark batch, streaming and machine-learning jobs for raw e-commerce data feeds."""
