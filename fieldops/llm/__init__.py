"""Preparing text and vectors for training language models: extraction,
de-duplication, filtering, scoring, token counts, mixing and packing."""
