"""Spatial analytics on merged places."""
