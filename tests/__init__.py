"""Test suite and shared test helpers."""

import os

# The reference model fits are small, so extra BLAS threads would only compete with Spark.
os.environ.setdefault("OMP_NUM_THREADS", "1")
