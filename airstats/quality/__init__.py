"""Data quality checks to run on incoming data before it is used downstream."""
