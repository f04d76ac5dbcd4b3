"""A bounded memory of values that were needed lately."""

from __future__ import annotations

from collections.abc import Callable, Iterable


class RecentValues:
    """Remembers what ``learn`` found for each key, and forgets keys that stay unused.

    Keys are kept in two generations of at most ``most`` keys each. A key that is
    asked for moves to the newer one; when that is full, it becomes the older
    one, and what was still in the older one is forgotten. ``learn`` gets the
    unknown keys and returns their values in the same order.
    """

    def __init__(self, learn: Callable[[list], Iterable], most: int):
        self._learn = learn
        self._most = most
        self._new: dict = {}
        self._old: dict = {}

    def values(self, keys: set) -> dict:
        """A mapping that holds the value of every one of ``keys``; use it before the next call."""
        self._make_room()
        # ``difference`` with a dict looks up each key; ``-`` with its keys would walk through all of them.
        self._add(keys.difference(self._new))
        return self._new

    def listed(self, keys: list) -> list:
        """The value of each of ``keys``, which are all different; no value may be ``None``."""
        self._make_room()
        values = list(map(self._new.get, keys))
        places = [place for place, value in enumerate(values) if value is None]
        self._add({keys[place] for place in places})
        for place in places:
            values[place] = self._new[keys[place]]
        return values

    def _make_room(self) -> None:
        if len(self._new) > self._most:
            self._old, self._new = self._new, {}

    def _add(self, missing: set) -> None:
        unknown = list(missing.difference(self._old))
        self._new.update((key, self._old[key]) for key in missing.difference(unknown))
        self._new.update(zip(unknown, self._learn(unknown), strict=True))
