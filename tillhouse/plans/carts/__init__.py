"""Carts, wishlists, coupons and checkout."""
