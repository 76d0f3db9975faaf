"""Restartable end-to-end jobs that combine sources and operators."""
