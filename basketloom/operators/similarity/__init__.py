"""Jaccard similarity joins over sets: audiences, baskets and the words of a text.

The exact join deduplicates identical sets (``twins``) and generates candidates by prefix filtering
(``prefix_filter``), which has no false negatives. The approximate joins generate candidates with
MinHash LSH (``minhash``) and fall back to the exact join for oversized buckets. Both verify each
candidate by computing its exact intersection size, in ``baskets`` for sets of any size and in
``texts`` for sets that fit in a single row.
"""
