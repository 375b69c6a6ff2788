"""Column expressions for text, itemsets, bit masks and entropy."""
