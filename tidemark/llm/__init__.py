"""Preparation of training text: cleaning, de-duplication, tokenising, packing, sharding and search."""
