"""The order line fact table and the revenue marts."""
