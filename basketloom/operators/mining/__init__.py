"""Exact frequent-pattern mining on ``Baskets``.

An *itemset* is a sorted array of distinct items, and its *support* is the number of baskets that
contain all of its items. Results include the baskets' group columns, if there are any.
"""
