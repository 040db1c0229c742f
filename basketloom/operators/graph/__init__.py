"""Iterative algorithms on the graph of users and businesses. Each iteration materializes its result."""
