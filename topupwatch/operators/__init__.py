"""Record filters, the province lookup and the report transforms."""
