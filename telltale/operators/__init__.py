"""DataFrame operators that clean text, encode baskets, and count and score itemsets."""
