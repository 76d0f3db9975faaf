"""Tests for webtally."""

import os

import pytest

# Limit OpenBLAS threads: the brute-force implementations run alongside Spark, which already uses every core.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")

pytest.register_assert_rewrite("tests.helpers")
