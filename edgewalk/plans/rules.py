"""Rules for propagating labels along edges and ranking candidate labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewalk.plans.frames import to_aliased_columns


@dataclass(frozen=True)
class Rule:
    """SQL expressions that define how a search propagates and aggregates labels.

    Attributes:
        offer: each label column's candidate value at ``dst``, from the ``src`` label and the edge.
        rank: the columns that order labels, ascending. A vertex is expanded again whenever it
            receives a smaller label. If empty, the first label received is final.
        merge: aggregate expressions for columns that combine all candidates in a step. The other
            columns all come from one candidate: the minimum by ``rank``, with ties broken by
            those columns in order.
        where: a predicate on the label and edge that must hold for the edge to be traversed.
        rekey: new values for key columns that change along an edge, such as the vertex type.
    """

    offer: Mapping[str, str]
    rank: Sequence[str] = ()
    merge: Mapping[str, str] = field(default_factory=dict)
    where: str | None = None
    rekey: Mapping[str, str] = field(default_factory=dict)

    # Maximum number of state checkpoints before compaction.
    max_parts: ClassVar[int] = 8

    @property
    def goes_level_by_level(self) -> bool:
        """Whether this is a plain breadth-first search that traverses every edge once."""
        return type(self) is Rule and not (self.rank or self.where or self.rekey)

    def offers(self, expanded: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Compute candidate labels for destination vertices from labels joined to out-edges."""
        if self.where:
            expanded = expanded.filter(self.where)
        return expanded.select(*to_aliased_columns(self._at_target(by)))

    def best(self, labels: DataFrame, key: Sequence[str]) -> DataFrame:
        """Aggregate ``labels`` to the best label per key."""
        return labels.groupBy(*key).agg(*to_aliased_columns(self._aggregates()))

    def improvements(
        self, candidates: DataFrame, known: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Return the candidates that improve on every known label for their key."""
        # Prefix the columns instead of using a table alias, which loses a union's partitioning.
        known = known.toDF(*[f"known_{name}" for name in known.columns])
        conditions = [f"known_{name} = {name}" for name in key]
        if self.rank:
            conditions.append(f"{self._order('known_')} <= {self._order()}")
        return candidates.join(known, F.expr(" AND ".join(conditions)), "left_anti")

    def latest(self, history: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the current label for each key, dropping superseded labels."""
        return self.best(history, key) if self.rank else history

    def _at_target(self, by: Sequence[str]) -> dict[str, str]:
        return {
            **{name: self.rekey.get(name, name) for name in by},
            "vertex": "dst",
            **self.offer,
        }

    def _aggregates(self) -> dict[str, str]:
        payload_cols = [
            name for name in self.offer if name not in (*self.rank, *self.merge)
        ]
        sort_cols = [*self.rank, *payload_cols]
        min_expr = f"min(({', '.join(sort_cols)}))"
        agg_exprs = {
            name: f"{min_expr}.{name}" if len(sort_cols) > 1 else min_expr
            for name in sort_cols
        }
        return {name: self.merge.get(name) or agg_exprs[name] for name in self.offer}

    def _order(self, prefix: str = "") -> str:
        return f"({', '.join(prefix + name for name in self.rank)})"
