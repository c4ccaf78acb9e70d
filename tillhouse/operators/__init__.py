"""Generic DataFrame transformations, parameterised by columns and keys, with no sales-specific logic."""
