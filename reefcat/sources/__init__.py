"""Inputs and outputs: catalogue tables, file listings, annotation exports and blobs."""
