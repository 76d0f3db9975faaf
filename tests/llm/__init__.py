"""Tests for the corpus preparation operators. All test texts are synthetic."""
