"""Labelling functions: cheap, noisy heuristics that vote on whether a text is toxic."""

import re
import zlib
from collections import Counter
from collections.abc import Collection, Container, Iterable
from dataclasses import dataclass, replace

SIZE_CLASSES = frozenset(f"#{bits}" for bits in range(32))
# Number of feature hashing slots for terms and word prefixes. This bounds the model size.
SLOTS = 2**24

_WORD = re.compile(r"[^\W\d_]+")
_STEM_LETTERS = (4, 5)
PREFIX_LENGTH = min(_STEM_LETTERS)
STEM_MARKER = "*"
_LEXICON_SHARDS = 4


@dataclass(frozen=True)
class LabellingFunction:
    """A rule that votes either toxic or clean when it fires, and abstains otherwise.

    It fires if a text contains ``at_least`` or more distinct terms from ``lexicon`` and matches ``pattern``,
    if set. The lexicon acts as a prefilter, so most texts skip the regex search.
    """

    name: str
    lexicon: frozenset[str | int] = frozenset()
    pattern: str | None = None
    at_least: int = 1
    says_toxic: bool = True

    def fires(self, text: str, terms: set[str | int]) -> bool:
        """Return whether the rule fires on a text. ``terms`` must be hashed if the lexicon is hashed."""
        has_terms = len(terms & self.lexicon) >= self.at_least
        return has_terms and (
            self.pattern is None or re.search(self.pattern, text) is not None
        )


def extract_terms(text: str, prefix_slots: Container[int] | None = None) -> set[str]:
    """Return a text's lowercased words, their stems and its size class.

    Stems, such as ``idio*``, cover inflections and compounds; ``idio**`` means that several words share the
    stem. The size class, such as ``#7`` for 64 to 127 distinct words, lets a classifier learn that a single
    suspicious word is weaker evidence in a long text. If ``prefix_slots`` is given, words whose first
    ``PREFIX_LENGTH`` letters do not hash to one of those slots are skipped.
    """
    words = set(_WORD.findall(text.lower()))
    size_class = f"#{len(words).bit_length()}"
    if prefix_slots is not None:
        words = {
            word
            for word in words
            if zlib.crc32(word[:PREFIX_LENGTH].encode()) % SLOTS in prefix_slots
        }
    stems = Counter(
        [
            word[:size] + STEM_MARKER
            for size in _STEM_LETTERS
            for word in words
            if len(word) >= size
        ]
    )
    repeated_stems = [stem + STEM_MARKER for stem, count in stems.items() if count > 1]
    return words.union(stems, repeated_stems, [size_class])


def hash_terms(terms: Iterable[str]) -> frozenset[int]:
    """Hash terms to slots. The hash matches Spark's ``crc32``."""
    return frozenset(zlib.crc32(term.encode()) % SLOTS for term in terms)


def _lexicon(words: str) -> frozenset[str]:
    return frozenset(words.split())


# Common abusive and polite words in English, German, French and Spanish. These are only seed lexicons.
_INSULTS = _lexicon(
    "idiot idiots moron morons imbecile cretin loser losers jerk dumbass scumbag bastard "
    "idioten trottel dummkopf abruti crétin connard idiota imbécil gilipollas"
)
_CONTEMPT = _lexicon(
    "stupid dumb pathetic worthless useless disgusting ugly vile filthy brainless "
    "dumm erbärmlich widerlich stupide minable dégoûtant estúpido asqueroso patético"
)
_PROFANITY = _lexicon(
    "fuck fucking shit bullshit asshole bitch crap scheiße arschloch merde putain mierda joder"
)
_VIOLENCE = _lexicon("kill hurt beat destroy strangle stab shoot")
_COURTESY = _lexicon("please thanks thank kindly grateful bitte danke merci gracias")

SEED_LABELLING_FUNCTIONS = (
    LabellingFunction("insult", _INSULTS),
    LabellingFunction("contempt", _CONTEMPT),
    LabellingFunction("profanity", _PROFANITY),
    LabellingFunction(
        "personal_attack",
        _INSULTS | _CONTEMPT,
        r"(?i)\b(?:you(?:'re| are)|du bist|tu es|eres)\b",
    ),
    LabellingFunction(
        "threat",
        _VIOLENCE,
        rf"(?i)\b(?:{'|'.join(sorted(_VIOLENCE))}) (?:you|yourself)\b",
    ),
    LabellingFunction(
        "dismissal",
        _lexicon("shut hell dead"),
        r"(?i)\b(?:shut up|go to hell|drop dead)\b",
    ),
    LabellingFunction("shouting", pattern=r"!!(?<=[A-Z]{4}!!)", at_least=0),
    LabellingFunction("courtesy", _COURTESY, says_toxic=False),
)


def build_labelling_functions(
    seeds: Collection[LabellingFunction],
    word_slots: frozenset[int],
    stem_slots: frozenset[int],
    benign_terms: Collection[str],
) -> list[LabellingFunction]:
    """Build labelling functions with hashed lexicons from the seeds and the mined toxic words and stems.

    ``benign_terms`` are removed from the toxic seed lexicons. Mined words are sharded across several
    labelling functions so that agreement between them counts as evidence.
    """
    seeds = [
        replace(
            seed,
            lexicon=hash_terms(
                seed.lexicon - set(benign_terms if seed.says_toxic else ())
            ),
        )
        for seed in seeds
    ]
    toxic_slots = word_slots.union(
        *[seed.lexicon for seed in seeds if seed.says_toxic and seed.pattern is None]
    )
    shards = [
        frozenset(slot for slot in word_slots if slot % _LEXICON_SHARDS == shard)
        for shard in range(_LEXICON_SHARDS)
    ]
    return [
        *seeds,
        *[
            LabellingFunction(f"mined_words_{number}", shard)
            for number, shard in enumerate(shards, 1)
        ],
        LabellingFunction("mined_stems", stem_slots),
        LabellingFunction("repeated_abuse", toxic_slots, at_least=2),
    ]
