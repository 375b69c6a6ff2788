"""Search algorithms for itemsets with high joint entropy."""
