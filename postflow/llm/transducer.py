"""A minimal acyclic transducer from a sorted list of terms to their places in it."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


class Transducer:
    """Maps each of its terms to its ordinal and every other string to none.

    States that accept the same endings are one state, so endings are stored
    once. Each arc has the number of terms that sort before those beyond it; their
    sum along a term's path is the term's ordinal.
    """

    def __init__(self, arcs: np.ndarray, finals: np.ndarray):
        """``arcs``: rows of state, character, next state, number. The highest state is the first."""
        self.arcs, self.finals = arcs, finals
        self.states = [{} for _ in range(int(arcs[:, 0].max(initial=0)) + 1)]
        for state, label, following, before in arcs.tolist():
            self.states[state][chr(label)] = following, before
        self.accepts = set(finals.tolist())

    @classmethod
    def of(cls, terms: Iterable[str]) -> Transducer:
        """Built from distinct terms in ascending order, one after the other.

        Only the states of the last term can still get arcs. As soon as a term
        leaves a state, that state is merged with an equal one.
        """
        known, sizes, arcs, finals = {}, [], [], []

        def settle(final: bool, outgoing: tuple) -> int:
            if (final, outgoing) not in known:
                state, count = len(sizes), int(final)
                for label, following in outgoing:
                    arcs.append((state, label, following, count))
                    count += sizes[following]
                sizes.append(count)
                if final:
                    finals.append(state)
                known[final, outgoing] = state
            return known[final, outgoing]

        last, path = "", [[False, []]]  # for each character of the last term: does a term end here, arcs so far
        for term in [*terms, None]:
            shared = 0
            while term is not None and shared < min(len(last), len(term)) and last[shared] == term[shared]:
                shared += 1
            while len(path) > shared + 1:
                final, outgoing = path.pop()
                path[-1][1].append((ord(last[len(path) - 1]), settle(final, tuple(outgoing))))
            if term is not None:
                path.extend([False, []] for _ in term[shared:])
                path[-1][0], last = True, term
        final, outgoing = path[0]
        if (final, tuple(outgoing)) in known:  # one of the endings; the first state must have the highest number
            known.clear()
        settle(final, tuple(outgoing))
        return cls(np.array(arcs, np.uint32).reshape(-1, 4), np.array(finals, np.uint32))

    def ordinal(self, term: str) -> int:
        """Place of ``term`` among the terms, from 0; -1 if it isn't one."""
        state, place, states = len(self.states) - 1, 0, self.states
        for character in term:
            step = states[state].get(character)
            if step is None:
                return -1
            state = step[0]
            place += step[1]
        return place if state in self.accepts else -1
