"""Detect account attacks from login attempts."""
