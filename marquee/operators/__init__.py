"""Lazy DataFrame transformations of the listing pipeline."""
