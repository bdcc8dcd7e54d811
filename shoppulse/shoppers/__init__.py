"""Shopper behavior analytics: sessions, carts, purchases and segmentation."""
