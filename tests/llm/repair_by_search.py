"""Pure-Python reference for conversation repair, using a forward uniform-cost search over edit sequences."""

import hashlib
import heapq
import re
from collections.abc import Sequence
from itertools import pairwise


def find_violations(rows: Sequence[tuple[str, str]]) -> list[str | None]:
    """Return the first violation for each ``(role, text)`` row, or ``None`` if the row is valid."""
    seen, violations = set(), []
    for role, text in rows:
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        violations.append(
            next((violation for violation, applies in checks.items() if applies), None)
        )
        seen.add((role, text))
    return violations


def find_min_cost_repair(
    rows: Sequence[tuple[str, str]],
) -> tuple[int, str, list[tuple[str, str]]]:
    """Return the cost, edit script and repaired rows. Partial repairs are explored by cost, then by edit script."""
    violations = find_violations(rows)
    frontier = [(0, "", 0, [])]
    visited = set()
    while True:
        cost, edit_script, n_read, repaired = heapq.heappop(frontier)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or (n_read, role_initials) in visited
        ):
            continue
        visited.add((n_read, role_initials))
        if n_read == len(rows) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, edit_script, repaired
        transitions = [
            (2, "I", 0, [(new_role, "")]) for new_role in ("user", "assistant")
        ]
        if n_read < len(rows):
            transitions.append((3, "D", 1, []))
            if violations[n_read] in (None, "truncated"):
                truncation_penalty, text = (
                    violations[n_read] == "truncated",
                    rows[n_read][1],
                )
                transitions.append((truncation_penalty, "K", 1, [rows[n_read]]))
                transitions += [
                    (2 + truncation_penalty, "R", 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, edit, n_consumed, added_rows in transitions:
            heapq.heappush(
                frontier,
                (
                    cost + edit_cost,
                    edit_script + edit,
                    n_read + n_consumed,
                    repaired + added_rows,
                ),
            )


def build_repair_report(
    turns: Sequence[tuple[int | None, str, str]],
) -> tuple[tuple, list[tuple[str, str]]]:
    """Return the repair report and repaired rows for one conversation's ``(turn, role, text)`` records."""
    rows = [
        row[1:]
        for row in sorted(
            turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
        )
    ]
    turn_numbers = {turn for turn, *_ in turns} - {None}
    violations = find_violations(rows)
    n_missing_turns = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        first[0][:1] + second[0][:1] not in ("su", "ua", "au")
        for first, second in pairwise(rows)
    )
    cost, edit_script, repaired = find_min_cost_repair(rows)
    return (
        n_missing_turns,
        *map(violations.count, ("blank", "duplicate", "truncated")),
        n_invalid_transitions,
        cost,
        edit_script,
    ), repaired


def transcript_digest(repaired: Sequence[tuple[str, str]]) -> str:
    """Return the SHA-256 hex digest of a transcript."""
    return hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
