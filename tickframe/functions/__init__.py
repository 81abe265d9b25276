"""Scalar column functions and task-side numeric kernels."""
