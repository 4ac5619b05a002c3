"""Results that a Python worker keeps for the words that it sees again and again."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Sequence


class Remembered:
    """Values of keys, computed for many new ones at a time.

    At most ``most`` values are held beside those just asked for, and as many
    that are a little older.  Older ones that are asked for again stay, so
    frequent keys are hardly ever forgotten.
    """

    def __init__(self, compute: Callable[[list], Iterable], most: int):
        self.compute, self.most, self.newer, self.older = compute, most, {}, {}

    def of(self, keys: set[Hashable]) -> dict:
        """A table that holds the values of all ``keys``."""
        new = keys.difference(self.newer)
        if len(self.newer) + len(new) > self.most:
            self.older, self.newer = self.newer, {}
            new = keys
        again = new.intersection(self.older)
        for key in again:
            self.newer[key] = self.older[key]
        fresh = list(new - again)
        self.newer.update(zip(fresh, self.compute(fresh)))
        return self.newer

    def each(self, keys: Sequence[Hashable]) -> list:
        """The values of different ``keys``, in their order; none may be None."""
        found = list(map(self.newer.get, keys))
        missing = [i for i, value in enumerate(found) if value is None]
        known = self.of({keys[i] for i in missing})
        for i in missing:
            found[i] = known[keys[i]]
        return found
