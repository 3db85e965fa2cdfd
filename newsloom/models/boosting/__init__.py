"""Distributed training of multiclass gradient-boosted trees with softmax loss.

MLlib's boosted trees are binary and have no leaf regularization, so training is implemented here. Weights are binned
by per-term quantiles and packed once. Iterations run sequentially: each computes the per-row derivatives and grows its
trees together, one level per pass. In each pass, every term shard reports its best split per node.

For most terms a histogram is about as large as the postings themselves, so the postings are copied to the term's shard
once. The shard keeps a replica of the margins of the rows that contain its terms, and each pass sends it one bit per
row and tree. Only for very common terms do partitions aggregate their derivatives by node and bin and shuffle the sums.
They do so for the smaller child of a split; the shard derives the sibling by subtraction from the parent's histogram,
cached from the previous pass. See ``trunks`` for how a shard avoids scanning all of its postings for every node.
"""

from newsloom.models.boosting.settings import PLAIN, REGULARIZED, BoostingSettings
from newsloom.models.boosting.training import fit_trees

__all__ = ["PLAIN", "REGULARIZED", "BoostingSettings", "fit_trees"]
