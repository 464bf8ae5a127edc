"""Random filler text that resembles natural language."""

from random import Random

_ONSETS = (
    "b c ch d f g h j k l m n p qu r s sch sh st t th tr v w wh z".split() + [""] * 8
)
_RHYMES = "a ai an and ar e ea eau ed ei en ent er es i ie in ing ion it o on or ou u un ung y".split()


def word(rng: Random, syllables: int = 0) -> str:
    return "".join(
        rng.choice(_ONSETS) + rng.choice(_RHYMES)
        for _ in range(syllables or rng.randint(1, 3))
    )


def generate_sentence(rng: Random, min_words: int, max_words: int) -> str:
    return (
        " ".join(
            word(rng) for _ in range(rng.randint(min_words, max_words))
        ).capitalize()
        + "."
    )
