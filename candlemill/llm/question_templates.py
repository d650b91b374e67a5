"""Text templating: replace numbers, names and units with typed placeholders.

A token is a number, a run of letters, a Chinese or Japanese character, or a currency, percent or
degree sign. Token types are context-independent, so a passage has the same template wherever it is
quoted. For that reason every capitalised word counts as a name, even at the start of a sentence.
Consecutive tokens of the same type with no punctuation between them, as in "Mary Jane" or
"twenty-five", are merged into a single placeholder.
"""

import re
import unicodedata
from typing import NamedTuple

import numpy as np
import xxhash

from candlemill.llm.words import Ragged

LITERAL, NUMBER, NAME, UNIT = range(4)

# Spelled-out numbers that appear in questions.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()

# Units of length, weight, volume, time, speed, money and proportion.
UNIT_WORDS = """
    mm cm m km millimeters centimeter centimeters meter meters metre metres kilometer kilometers
    kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml l liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years mph kph
    $ € £ ¥ cent cents dollar dollars euro euros yen % percent ° degree degrees
""".split()

# Changing a name often changes the pronouns too, so these are all normalised to one token.
PRONOUNS = frozenset("he she him her his hers himself herself".split())

_PLACEHOLDER_TYPES = dict.fromkeys(NUMBER_WORDS, NUMBER) | dict.fromkeys(
    UNIT_WORDS, UNIT
)
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
_TOKEN_PATTERN = re.compile(
    rf"([^\W\d_{_CJK_RANGES}]+|\d+(?:[.,]\d+)*|[$€£¥%°{_CJK_RANGES}])([.,;:!?)]?)"
)
_PLACEHOLDER_HASHES = np.array(
    [xxhash.xxh3_64_intdigest(b"<%d>" % token_type) for token_type in range(4)],
    np.uint64,
)
# The low bits of a token hold its type and whether punctuation follows it.
_KIND, _PAUSE, _FLAG_BITS = 3, 4, 3


class TokenizedTexts(NamedTuple):
    """Texts as lists of ``elements``, each the hash of a literal token or of a placeholder.

    ``fillers`` holds the hash of the token that each placeholder replaced, or 0 for a literal.
    Element ``i`` spans the tokens from ``edges[i]`` up to ``edges[i + 1]``, indexed across all texts.
    """

    elements: Ragged
    fillers: np.ndarray
    edges: np.ndarray


def encode_words(words: list[str]) -> list[list[int]]:
    """Tokenize each word and encode every token as a hash with flags in the low bits."""
    tokens_per_word = (
        _TOKEN_PATTERN.findall(unicodedata.normalize("NFKC", word)) for word in words
    )
    return [[_encode_token(*token) for token in tokens] for tokens in tokens_per_word]


def read_wording(tokens: Ragged) -> TokenizedTexts:
    """Return every token as a case-insensitive literal, without placeholders."""
    n_tokens = len(tokens.values)
    token_hashes = tokens._replace(values=_extract_token_hashes(tokens.values))
    return TokenizedTexts(
        token_hashes, np.zeros(n_tokens, np.uint64), np.arange(n_tokens + 1)
    )


def read_template(tokens: Ragged) -> TokenizedTexts:
    """Replace each run of names, numbers or units with a placeholder whose filler is its last token."""
    flags = tokens.values.astype(np.uint8) & (_KIND | _PAUSE)
    is_boundary = np.ones(len(flags) + 1, bool)
    is_boundary[1:-1] = (flags[:-1] == LITERAL) | (flags[:-1] != flags[1:] & _KIND)
    is_boundary[tokens.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_types = flags[is_boundary[1:]] & _KIND
    token_hashes = _extract_token_hashes(tokens.values[is_boundary[1:]])
    is_placeholder = token_types != LITERAL
    elements = np.where(is_placeholder, _PLACEHOLDER_HASHES[token_types], token_hashes)
    return TokenizedTexts(
        Ragged(elements, boundaries.searchsorted(tokens.offsets)),
        token_hashes * is_placeholder,
        boundaries,
    )


def _extract_token_hashes(tokens: np.ndarray) -> np.ndarray:
    return tokens >> np.uint64(_FLAG_BITS)


def _encode_token(token: str, punctuation: str) -> int:
    normalized = token.casefold()
    if normalized in PRONOUNS:
        normalized, token_type = "he", LITERAL
    elif token[0].isdigit():
        token_type = NUMBER
    else:
        token_type = _PLACEHOLDER_TYPES.get(
            normalized, NAME if token[0].isupper() else LITERAL
        )
    flags = token_type | _PAUSE if punctuation else token_type
    return (
        xxhash.xxh3_64_intdigest(normalized.encode()) >> _FLAG_BITS << _FLAG_BITS
        | flags
    )
