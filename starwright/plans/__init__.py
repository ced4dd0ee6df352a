"""The batch jobs of the scholarship warehouse, composed from the operators."""
