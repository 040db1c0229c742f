"""Text corpus preprocessing for language model training: filtering, deduplication, tokenization and packing.

Nothing else in the library depends on this subpackage. Unless documented otherwise, operators
preserve all input rows and columns, and added columns overwrite existing columns of the same name.
"""
