"""Retail business logic as DataFrame transformations. Operators do not publish any output."""
