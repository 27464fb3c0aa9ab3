"""Small NumPy helpers that run inside Spark tasks, each on one block, cell, sample or series."""
