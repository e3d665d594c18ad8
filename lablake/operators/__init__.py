"""DataFrame operators: the quality split, joins, counting and ranking, history."""

from lablake.operators.joins import skew_aware_join
from lablake.operators.quality import Rules, curate, rule_failures, tag_split
from lablake.operators.ranking import position_by, value_counts

__all__ = [
    "Rules",
    "curate",
    "position_by",
    "rule_failures",
    "skew_aware_join",
    "tag_split",
    "value_counts",
]
