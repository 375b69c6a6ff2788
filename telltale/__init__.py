"""Mine the features whose presence best distinguishes baskets, using Spark.

This module exports the main API for going from text to a mined itemset. See the subpackages for the rest.
"""

from telltale.mining.greedy import mine_greedy, mine_per_group
from telltale.mining.two_phase import (
    Proposals,
    best_itemset,
    mine_two_phase,
    mine_two_phase_full,
)
from telltale.operators.cleaning import clean_texts, kept_words
from telltale.operators.counts import projection_counts
from telltale.operators.dataset import Dataset
from telltale.operators.extensions import best_extensions, score_extensions
from telltale.operators.itemsets import as_itemsets
from telltale.operators.scores import joint_entropy
from telltale.operators.vocabulary import Vocabulary
from telltale.sources.stored import load

__version__ = "0.3.0"
__all__ = [
    "Dataset",
    "Proposals",
    "Vocabulary",
    "as_itemsets",
    "best_extensions",
    "best_itemset",
    "clean_texts",
    "joint_entropy",
    "kept_words",
    "load",
    "mine_greedy",
    "mine_per_group",
    "mine_two_phase",
    "mine_two_phase_full",
    "projection_counts",
    "score_extensions",
]
