"""DataFrame transformations that process all runs of an archive at once.

An operator's ``run`` parameter lists the key columns that identify a run in its input.
"""
