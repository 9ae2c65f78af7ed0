"""Models trained across all runs. Each writes its model and result tables under ``output``."""
