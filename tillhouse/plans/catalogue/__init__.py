"""Products, product reviews and catalogue changes."""
