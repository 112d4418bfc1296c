"""Writers for text outputs and tables."""
