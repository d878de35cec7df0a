"""Column functions that apply rule tables: sizes, teams, type overrides."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowmetrics.rules import Rules


def story_points(labels: Column, rules: Rules) -> Column:
    """Points of the largest T-shirt size among whole, exactly spelled labels.

    No match, NULL or empty labels give NULL.
    """
    expr = None
    for spellings, points in sorted(rules.size_points, key=lambda sp: -sp[1]):
        cond = F.arrays_overlap(labels, F.array(*[F.lit(s) for s in spellings]))
        expr = F.when(cond, F.lit(points)) if expr is None else expr.when(cond, F.lit(points))
    return expr.otherwise(F.lit(None).cast("int")).cast("int")


def team_of(component: Column, rules: Rules) -> Column:
    """Team of a component name, exact match; unmapped names give NULL."""
    mapping = rules.team_of_component
    lookup = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))
    return F.try_element_at(lookup, component)


def reported_type(key: Column, issue_type: Column, rules: Rules) -> Column:
    """Issue type as reported: the override type for the listed keys."""
    return F.when(key.isin(list(rules.fail_keys)), F.lit(rules.fail_type)).otherwise(issue_type)
