"""Preparing text for language-model training: fingerprints, de-duplication, packing, filters."""
