"""Column-level functions: message decoding and encoding, text rules, ids, synthetic values."""
