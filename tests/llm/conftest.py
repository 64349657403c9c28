import random

import pytest


@pytest.fixture
def prose():
    """A maker of invented texts: ``prose(seed, words)``."""

    def make(seed: int, count: int) -> str:
        rng = random.Random(seed)
        return " ".join(rng.choice("abcdefgh") + rng.choice("aeiou") + rng.choice("klmnprst") + rng.choice(["", "en", "ing"]) for _ in range(count))

    return make
