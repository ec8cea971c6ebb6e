"""Limits on what one task may receive."""

from collections import Counter


def at_most(limit, compare):
    """``compare``, failing if more than ``limit`` rows of one anchor reach it."""

    def checked(batches):
        seen = Counter()

        def counted():
            for batch in batches:
                seen.update(batch["anchor"].to_pylist())
                assert max(seen.values(), default=0) <= limit, "one task holds a whole group"
                yield batch

        yield from compare(counted())

    return checked
