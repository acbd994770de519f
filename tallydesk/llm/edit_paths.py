"""Find the minimum-cost edits that make roles alternate, as a shortest path through a graph of rows and states.

A path's weight is packed into one integer. The high bits hold the cost. The fixed-width low bits encode the audit
string, one octal digit per edit, left-aligned and zero-padded. Comparing weights therefore orders paths by cost
and then by the ASCII order of their audits, so the search only needs ``min``.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from typing import NamedTuple

# States of the role state machine. A finished conversation is either empty or has an optional system turn
# followed by user-assistant pairs.
EMPTY, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
FINISHED = len(STATES)
BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")

_TRANSITIONS = (
    {"s": AFTER_SYSTEM, "u": AFTER_USER},
    {"u": AFTER_USER},
    {"a": AFTER_ASSISTANT},
    {"u": AFTER_USER},
)
_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_INSERTS_TO_FINISH = (0, 2, 1, 0)
# Delete, Insert, Keep and Rerole, in ASCII order.
_TO_DIGITS = str.maketrans("DIKR", "1234")
_TO_LETTERS = str.maketrans("1234", "DIKR", "0")
_DIGIT_BITS = 3

# Per-row search input: the first letter of the role, and the fault or None.
TurnLabel = tuple[str, str | None]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit operation and the penalty for retaining a truncated row. Keeping a row is otherwise free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "Every edit must cost something, and a truncated row no less than nothing."
            )


class _Edge(NamedTuple):
    before: int
    after: int
    cost: int
    digits: int
    bits: int

    @classmethod
    def of(cls, from_state: int, to_state: int, cost: int, edits: str) -> "_Edge":
        return cls(
            from_state,
            to_state,
            cost,
            int("0" + edits.translate(_TO_DIGITS), 8),
            _DIGIT_BITS * len(edits),
        )


def audit_bits(n_rows: int) -> int:
    """Return the bit width of the encoded audit, allowing one insertion before each row and two after the last."""
    return _DIGIT_BITS * (2 * n_rows + 2)


def decode_weight(weight: int, n_rows: int) -> tuple[int, str]:
    """Unpack a path weight into its cost and audit string."""
    cost, encoded_audit = divmod(weight, 1 << audit_bits(n_rows))
    return cost, f"{encoded_audit:o}".translate(_TO_LETTERS)


class PathFinder:
    """Find shortest edit paths. Results are cached because most conversations share a few role patterns."""

    def __init__(self, costs: EditCosts) -> None:
        self._costs = costs
        self._edges = cache(lambda label: list(self._edges_over(*label)))
        self.lightest = lru_cache(1024)(self._lightest)

    def _lightest(
        self, labels: tuple[TurnLabel, ...], exit_state: int
    ) -> dict[int, int]:
        """Return the minimum path weight to ``exit_state`` from each entry state that can reach it."""
        bits = audit_bits(len(labels))
        weights = {exit_state: 0}
        audit_mask = (1 << bits) - 1
        layers = [self._edges(label) for label in labels]
        if exit_state == FINISHED:
            final_inserts = enumerate(_INSERTS_TO_FINISH)
            layers.append(
                [
                    _Edge.of(state, FINISHED, count * self._costs.insert, "I" * count)
                    for state, count in final_inserts
                ]
            )
        for edges in reversed(layers):
            next_weights, weights = weights, {}
            for from_state, to_state, cost, digits, shift in edges:
                if (suffix_weight := next_weights.get(to_state)) is not None:
                    weight = ((suffix_weight >> bits) + cost << bits) + (
                        (digits << bits | suffix_weight & audit_mask) >> shift
                    )
                    weights[from_state] = min(weight, weights.get(from_state, weight))
        return weights

    def _edges_over(self, role_initial: str, fault: str | None) -> Iterator[_Edge]:
        """Yield the candidate edges for one row.

        A second insertion before a row is redundant, and insert-then-delete is omitted because "DI" sorts before "ID".
        """
        costs = self._costs
        for state in STATES:
            yield _Edge.of(state, state, costs.delete, "D")
            if fault in (BLANK, DUPLICATE):
                continue
            for insertion, current_state in (
                ("", state),
                ("I", _next_expected_state(state)),
            ):
                cost = costs.insert * len(insertion) + costs.truncated * (
                    fault == TRUNCATED
                )
                yield _Edge.of(
                    state,
                    _next_expected_state(current_state),
                    cost + costs.rerole,
                    insertion + "R",
                )
                if role_initial in _TRANSITIONS[current_state]:
                    yield _Edge.of(
                        state,
                        _TRANSITIONS[current_state][role_initial],
                        cost,
                        insertion + "K",
                    )


def _next_expected_state(state: int) -> int:
    return _TRANSITIONS[state][_EXPECTED_ROLE[state][0]]


def apply_edits(
    audit: str, rows: Sequence[tuple[str, str]], state: int = EMPTY
) -> list[tuple[str, str]]:
    """Apply the edits in ``audit`` to ``(role, text)`` rows. Inserted and reassigned turns get the next expected role."""
    repaired, row_iter = [], iter(rows)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(row_iter)
        if edit != "D":
            role = role if edit == "K" else _EXPECTED_ROLE[state]
            repaired.append((role, text))
            state = _TRANSITIONS[state][role[0]]
    return repaired
