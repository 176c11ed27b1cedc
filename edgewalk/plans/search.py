"""Core traversal loop: propagate labels along edges until convergence.

Each step joins the frontier to the edges, aggregates to the best candidate per vertex before and
after the shuffle, and drops candidates that do not improve on a known label. The remaining rows
form the next frontier and are the step's only output. Earlier frontiers stay co-partitioned with
the candidates, so the search state is neither shuffled nor rewritten between steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from edgewalk.plans.adjacency import Graph
from edgewalk.plans.checkpoints import CountedFrame, materialize
from edgewalk.plans.frames import union_all
from edgewalk.plans.lookup import Lookup
from edgewalk.plans.rules import Rule
from edgewalk.plans.skew import can_broadcast


class Search:
    """A batch of independent searches over one graph, advanced together.

    Args:
        graph: the graph to traverse.
        rule: the label propagation rule.
        seeds: the initial candidates, with the ``by`` columns, ``vertex`` and the label columns.
        by: non-null columns that identify each search.
        known: existing labels, which candidates must improve on and which are not expanded. If
            given as a lookup, only the labels for candidate keys are read from storage, until a
            step produces too many keys to broadcast.

    Attributes:
        frontier: the labels accepted by the latest step.
        steps: the number of hops traversed so far.
    """

    def __init__(
        self,
        graph: Graph,
        rule: Rule,
        seeds: DataFrame,
        by: Sequence[str] = (),
        known: DataFrame | Lookup | None = None,
    ):
        self._graph = graph
        self._rule = rule
        self._by = tuple(by)
        self._key = [*by, "vertex"]
        self._partitions = graph.partitions
        self._known: list[CountedFrame] = []
        self._stored = known if callable(known) else None
        if isinstance(known, DataFrame):
            self._known.append(graph.checkpoint(rule.best(known, self._key)))
        self._parts: list[CountedFrame] = []
        # In undirected BFS, an edge spans at most one level, so older levels are never revisited.
        self._last_levels_suffice = graph.symmetric and rule.goes_level_by_level
        self.steps = 0
        # New attribute IDs avoid ambiguity when the result is joined to the seeds' source table.
        self._accept(seeds.toDF(*seeds.columns))
        self._searches = self.frontier.rows if by else 1

    @property
    def active(self) -> bool:
        """Whether another step could still improve a label."""
        return self.frontier.rows > 0

    @property
    def size(self) -> int:
        """An upper bound on the row count of :meth:`labels`, exact if the rule has no rank."""
        return sum(part.rows for part in self._parts)

    def narrow(self, subset: DataFrame | CountedFrame) -> None:
        """Restrict the frontier to ``subset``. Excluded rows keep their labels."""
        self.frontier = materialize(subset)
        self._last_levels_suffice = False

    def offer(self, labels: DataFrame) -> None:
        """Add the ``labels`` that improve on the current state to the frontier."""
        pending, self._last_levels_suffice = self.frontier, False
        self._accept(labels)
        self.frontier = CountedFrame(
            _union([pending, self.frontier]), pending.rows + self.frontier.rows
        )

    def advance(self) -> None:
        """Expand the frontier by one hop."""
        state_row_count = self.size + sum(part.rows for part in self._known)
        self._graph.make_room(CountedFrame(self._parts[0].df, state_row_count))
        expanded = self._graph.expand(self.frontier, self._searches)
        self._match_partitions()
        if len(self._parts) > self._rule.max_parts:
            self._merge_parts()
        self._accept(self._rule.offers(expanded, self._by))
        self.steps += 1

    def run(self, max_steps: int | None = None) -> DataFrame:
        """Run until convergence or a total of ``max_steps`` hops, and return the labels."""
        while self.active and (max_steps is None or self.steps < max_steps):
            self.advance()
        return self.labels()

    def labels(self) -> DataFrame:
        """Return the best label found so far for each key, excluding ``known`` labels."""
        if len(self._parts) == 1:
            return self._parts[0].df
        return self._rule.latest(_union(self._parts), self._key)

    def _accept(self, candidates: DataFrame) -> None:
        best = self._rule.best(candidates, self._key)
        if state := self._known + (
            self._parts[-2:] if self._last_levels_suffice else self._parts
        ):
            best = self._rule.improvements(best, _union(state), self._key)
        self.frontier = self._graph.checkpoint(best)
        if self._stored and self.active:
            keys = self.frontier.select(*self._key)
            stored_labels = (
                self._stored(keys) if can_broadcast(keys) else self._load_stored()
            )
            improved_labels = self._rule.improvements(
                self.frontier.df, stored_labels, self._key
            )
            self.frontier = self._graph.checkpoint(improved_labels)
        self._parts.append(self.frontier)

    def _load_stored(self) -> DataFrame:
        """Load all stored labels into the search state so that later steps need no lookups."""
        stored_labels, self._stored = materialize(self._stored(None)), None
        self._graph.make_room(stored_labels)
        self._match_partitions()
        self._known.append(
            self._graph.checkpoint(self._rule.best(stored_labels.df, self._key))
        )
        return self._known[-1].df

    def _match_partitions(self) -> None:
        """Repartition the state if the graph's partition count has increased."""
        if self._partitions != self._graph.partitions:
            self._partitions = self._graph.partitions
            for parts in (self._known, self._parts):
                parts[:] = [
                    self._graph.checkpoint(df.repartition(*self._key))
                    for df, _ in parts
                ]

    def _merge_parts(self) -> None:
        """Compact recent checkpoints, skipping older ones larger than all later ones combined."""
        sizes = [part.rows for part in self._parts]
        start_idx = 0
        while start_idx < len(sizes) // 2 and sizes[start_idx] > sum(
            sizes[start_idx + 1 :]
        ):
            start_idx += 1
        merged = self._rule.latest(_union(self._parts[start_idx:]), self._key)
        self._parts[start_idx:] = [self._graph.checkpoint(merged)]


def _union(parts: Sequence[CountedFrame]) -> DataFrame:
    return union_all(part.df for part in parts)
