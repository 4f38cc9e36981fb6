"""E-commerce data models, implemented as DataFrame transformations."""
