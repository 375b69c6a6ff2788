"""Entropy formulas, in nats."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit

DECIMALS = 9
# Entropies that differ by more than this never round to the same value.
TIE_MARGIN = 2 * 10.0**-DECIMALS


def round_entropy(entropy: Column | str) -> Column:
    """Clamp entropy at zero and round it for reporting and ranking, so that summation order never breaks a tie."""
    return F.round(greatest(entropy, lit(0.0)), DECIMALS)


def entropy_of_counts(count_col: str = "n") -> Column:
    """Return an aggregate expression for the entropy of a group of positive counts."""
    return expr(
        f"ln(sum({count_col})) - sum({count_col} * ln({count_col})) / sum({count_col})"
    )


def entropy_contribution(count_col: str, total: int) -> Column:
    """Return an aggregate expression for the contribution of positive counts to the entropy of ``total`` baskets."""
    return expr(f"sum({count_col} * ln({total} / {count_col})) / {total}")


def split_entropy_nats(n_present: str, cell_size: str) -> Column:
    """Return the size-weighted entropy of a feature present in ``n_present`` of a cell's ``cell_size`` baskets.

    Summing this over an itemset's cells and dividing by the number of baskets gives the entropy
    gained by adding the feature to the itemset. Both arguments are SQL expressions.
    """
    n_absent = f"({cell_size} - {n_present})"
    nats = f"{n_present} * ln(({cell_size}) / {n_present}) + {n_absent} * ln(({cell_size}) / {n_absent})"
    return expr(f"IF({n_present} > 0 AND {n_absent} > 0, {nats}, 0D)")
