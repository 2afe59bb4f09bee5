"""Pure-Python reference word hashing, for tests that recompute an operator's features."""


def splitmix64(value: int) -> int:
    """Return the SplitMix64 output for the given state."""
    value = (value + 0x9E3779B97F4A7C15) % 2**64
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def hash_word(word: str) -> int:
    """Hash each (position, character) pair and return the unsigned 64-bit sum."""
    return (
        sum(
            splitmix64(position << 21 | ord(char)) for position, char in enumerate(word)
        )
        % 2**64
    )
