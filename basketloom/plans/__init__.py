"""Query plan utilities shared by the operators: lineage truncation, skew handling and ranking."""
