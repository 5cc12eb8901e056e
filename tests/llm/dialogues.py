"""Pure-Python reference implementation for testing the conversation repair operator."""

import re
from functools import cache
from hashlib import sha256
from itertools import pairwise

SPEAKERS = ("user", "assistant")


def detect_faults(rows) -> list[str | None]:
    faults = []
    for index, (_, role, text) in enumerate(rows):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            faults.append("blank")
        elif (role, text) in [row[1:] for row in rows[:index]]:
            faults.append("duplicate")
        else:
            faults.append(None if non_whitespace[-1] in ".!?" else "truncated")
    return faults


def brute_force_repair(rows, faults) -> tuple[int, str, tuple]:
    """Return (cost, audit, turns) for the minimum-cost repair, pruning needlessly long repairs."""

    @cache
    def search(position: int, initials: str) -> tuple | None:
        if not re.fullmatch("s?(ua)*u?", initials) or len(initials) > 2 * position + 2:
            return None
        edits = [(0, 2, "I", ((role, ""),)) for role in SPEAKERS]
        if position < len(rows):
            (_, original_role, text), fault = rows[position], faults[position]
            edits.append((1, 3, "D", ()))
            if fault in (None, "truncated"):
                edits.append((1, bool(fault), "K", ((original_role, text),)))
                edits += [
                    (1, 2 + bool(fault), "R", ((role, text),)) for role in SPEAKERS
                ]
        is_complete = position == len(rows) and re.fullmatch("(s?(ua)+)?", initials)
        candidates = [(0, "", ())] if is_complete else []
        for consumed, cost, edit_code, turns in edits:
            if suffix := search(
                position + consumed,
                initials + "".join(role[:1] or "?" for role, _ in turns),
            ):
                candidates.append(
                    (cost + suffix[0], edit_code + suffix[1], turns + suffix[2])
                )
        return min(candidates, default=None)

    return search(0, "")


def reference_report(rows) -> tuple:
    """Return gaps, the four fault counts, cost, audit and digest for (turn, role, text) rows."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    faults = detect_faults(rows)
    turn_numbers = {row[0] for row in rows} - {None}
    cost, audit, turns = brute_force_repair(rows, faults)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)),
        cost,
        audit,
        sha256("\n".join(map(":".join, turns)).encode()).hexdigest(),
    )
