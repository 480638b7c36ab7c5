"""Texts made up for the tests."""


def prose(seed, words=60, vocabulary=400):
    """Made-up words in a fixed random order."""
    import random
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))
