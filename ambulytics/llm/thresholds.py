"""Estimate quantiles for groups of any size, from one text to a third of the corpus."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Group size at which a group's own quantiles and the prior quantiles get equal weight.
PRIOR_TEXTS = 20


def blend_quantiles(group: Column, prior: Column) -> Column:
    """Shrink a group's ``quantiles`` towards the ``prior`` of a wider group, more so for small ``n_texts``.

    The group's weight grows with the square of its size, so that one outlier among three texts cannot
    shift the threshold enough to pass it.
    """
    weight = group["n_texts"] ** 2 / (group["n_texts"] ** 2 + PRIOR_TEXTS**2)
    group_quantiles = F.coalesce(group["quantiles"], prior)
    return F.zip_with(
        group_quantiles,
        prior,
        lambda group_q, prior_q: prior_q + weight * (group_q - prior_q),
    )
