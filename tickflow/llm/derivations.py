"""Find minimum-cost edits that make a conversation's roles alternate, via lightest derivation.

See Knuth, "A generalization of Dijkstra's algorithm" (1977). Item (i, q) means that the first i
steps can be repaired into a dialogue ending in state q. Applying a transition to an item yields a
new item, whose weight sums their costs and concatenates their audit strings. This weight function
is superior (its result is never less than its inputs). It is also monotone, because for two
equal-cost audits of the same item, neither is a prefix of the other. An item is therefore final
the first time it is popped from the priority queue.

A step is either a row, whose transitions are edits, or a segment with precomputed transitions.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from heapq import heappop, heappush
from typing import NamedTuple

# States: before the first turn; after a system, user or assistant turn; dialogue complete.
START = "^"
SYSTEM = "s"
USER = "u"
ASSISTANT = "a"
GOAL = "$"
# Expected next role in each state. A system turn is also allowed at the start.
_NEXT_SPEAKER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ACCEPTING_STATES = (START, ASSISTANT)
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
SOUND = "-"
BLANK = "b"
DUPLICATE = "d"
TRUNCATED = "t"


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit and the penalty for retaining a truncated row. A keep edit costs 0."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "costs must not be negative, and inserting must cost something"
            )


class DerivationWeight(NamedTuple):
    """A derivation's cost, its edit codes (`audit`) and the state after each edit."""

    cost: int = 0
    audit: str = ""
    states: str = ""


class Repair(NamedTuple):
    """The minimum-cost edit sequence for a segment, given its entry and exit states."""

    entry: str
    exit: str
    cost: int
    audit: str
    states: str


class Route(NamedTuple):
    """The minimum-cost path through consecutive segments, as one repair index per segment."""

    entry: str
    exit: str
    cost: int
    choices: list[int]


Item = tuple[int, str]
TransitionFn = Callable[[int, str], Iterable[tuple[Item, DerivationWeight]]]


def iter_finalised_items(
    entry_state: str, transition_fn: TransitionFn
) -> Iterator[tuple[Item, DerivationWeight]]:
    """Yield items reachable from (0, `entry_state`) with minimum weights, stopping at the goal."""
    heap = [(DerivationWeight(), (0, entry_state))]
    finalised = set()
    while heap:
        weight, item = heappop(heap)
        if item in finalised:
            continue
        finalised.add(item)
        yield item, weight
        if item[1] == GOAL:
            return
        for next_item, (cost, audit, states) in transition_fn(*item):
            if next_item not in finalised:
                next_weight = DerivationWeight(
                    weight.cost + cost, weight.audit + audit, weight.states + states
                )
                heappush(heap, (next_weight, next_item))


def segment_repairs(
    initials: str, faults: str, opens: bool, closes: bool, costs: EditCosts
) -> list[Repair]:
    """Return a segment's minimum-cost repair for each feasible pair of entry and exit states.

    Results are sorted by audit. Only a conversation's final segment (`closes`) may insert after its
    last row, so no audit is a prefix of another with the same entry state. Appending later edits
    therefore preserves their sort order.
    """

    def iter_transitions(
        position: int, state: str
    ) -> Iterator[tuple[Item, DerivationWeight]]:
        speaker = _NEXT_SPEAKER[state]
        if position < len(faults) or closes:
            yield (position, speaker), DerivationWeight(costs.insert, INSERT, speaker)
        if position == len(faults):
            if closes and state in _ACCEPTING_STATES:
                yield (position, GOAL), DerivationWeight()
            return
        yield (position + 1, state), DerivationWeight(costs.delete, DELETE, state)
        if faults[position] in (SOUND, TRUNCATED):
            penalty = costs.truncated * (faults[position] == TRUNCATED)
            role_code = initials[position]
            yield (position + 1, speaker), DerivationWeight(
                costs.rerole + penalty, REROLE, speaker
            )
            if role_code == speaker or (state, role_code) == (START, SYSTEM):
                yield (position + 1, role_code), DerivationWeight(
                    penalty, KEEP, role_code
                )

    repairs = [
        Repair(entry_state, state, *weight)
        for entry_state in ([START] if opens else _NEXT_SPEAKER)
        for (position, state), weight in iter_finalised_items(
            entry_state, iter_transitions
        )
        if (state == GOAL if closes else position == len(faults))
    ]
    return sorted(repairs, key=lambda repair: repair.audit)


def find_min_cost_routes(
    segments: Sequence[Sequence[tuple[str, str, int]]],
) -> list[Route]:
    """Return minimum-cost routes through consecutive segments of (entry, exit, cost) repairs.

    Repair indices replace audit strings as the tie-breaker, since both sort identically. Routes are
    returned in that order too, so they can be used as the repairs of a merged segment. A complete
    conversation has exactly one route.
    """

    def iter_transitions(
        position: int, state: str
    ) -> Iterator[tuple[Item, DerivationWeight]]:
        for index, (entry_state, exit_state, cost) in enumerate(
            segments[position] if position < num_segments else ()
        ):
            if entry_state == state:
                yield (position + 1, exit_state), DerivationWeight(cost, chr(index))

    num_segments = len(segments)
    routes = [
        Route(entry_state, state, weight.cost, list(map(ord, weight.audit)))
        for entry_state in {entry_state for entry_state, _, _ in segments[0]}
        for (position, state), weight in iter_finalised_items(
            entry_state, iter_transitions
        )
        if position == num_segments
    ]
    return sorted(routes, key=lambda route: route.choices)
