"""Template extraction: lowercase a text's words and replace numbers, names and units with typed placeholders."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratemart.llm.corpus import let

NUMBER, NAME, UNIT = PLACEHOLDERS = ("<number>", "<name>", "<unit>")

# Spelled-out numbers. "One" is excluded because it is often a pronoun.
NUMBER_WORDS = """
    zero two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, currency, etc.: first those with a regular plural, then all other spellings.
_COUNTED_UNITS = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile acre hectare milligram gram
    kilogram ton tonne ounce pound milliliter liter millilitre litre cup pint quart gallon second minute hour day
    week month year cent dollar euro rupee peso degree watt volt joule calorie
""".split()
_OTHER_UNITS = """
    mm cm km inch inches foot feet ft yd mg kg oz lb lbs ml sec min hr hrs mph kph penny pence yen yuan usd eur gbp
    percent celsius fahrenheit kelvin kw kwh kb mb gb $ € £ ¥ ₹ % °
""".split()
UNIT_WORDS = [*_COUNTED_UNITS, *(f"{unit}s" for unit in _COUNTED_UNITS), *_OTHER_UNITS]

# Words that are capitalised at the start of a sentence or question and should not be treated as names.
SENTENCE_OPENERS = """
    a after all an and are as at before but by calculate can compute determine did do does during each every find for
    from given he her his how i if in is it its let my now of on one our she since so solve some suppose that the
    their then there these they this those to was we were what when where which while who why will with you your
""".split()

# Matches one Kana or Han character, a run of letters, a number with its separators, or a unit symbol.
_TOKEN = r"[\u3040-\u9fff]|\p{IsAlphabetic}+|[0-9](?:[0-9.,]*[0-9])?|[$£¥%°€₹]"
# Pattern for the separators allowed within a multi-word name or number, and the characters it can match.
_JOINT = r"[ '’-]|(?<=Mr|Mrs|Ms|Dr)\. "
_JOINT_CHARACTERS = " '’-."


def canonicalise(text: Column) -> Column:
    """Return a struct of the text's lowercase `words`, its `template`, and the word offsets (`bounds`) of its entries.

    A word with a capital letter is a name unless it is a number, unit or sentence opener. Multi-word names and
    numbers, such as "Dr. Mary O'Hara" or "3 million", collapse into one placeholder; other punctuation ends the
    placeholder. Null is treated as an empty string.
    """

    def to_template_token(raw_token: Column, word: Column) -> Column:
        starts_with_digit = (word >= "0") & (word < ":")
        return (
            F.when(starts_with_digit | word.isin(NUMBER_WORDS), NUMBER)
            .when(word.isin(UNIT_WORDS), UNIT)
            .when(~raw_token.endswith(word) & ~word.isin(SENTENCE_OPENERS), NAME)
            .otherwise(word)
        )

    def build_template(
        raw_tokens: Column, words: Column, template_tokens: Column
    ) -> Column:
        def is_boundary(i: Column) -> Column:
            is_mergeable = (template_tokens[i] == NAME) | words[i].isin(NUMBER_WORDS)
            is_joined = F.left(raw_tokens[i], F.lit(1)).isin(*_JOINT_CHARACTERS)
            is_continuation = (
                (template_tokens[i] == template_tokens[i - 1])
                & is_mergeable
                & is_joined
            )
            return F.when((i > 0) & (i < F.size(words)), ~is_continuation).otherwise(
                True
            )

        def build_struct(bounds: Column) -> Column:
            template = F.transform(
                F.slice(bounds, 1, F.size(bounds) - 1), lambda i: template_tokens[i]
            )
            return F.struct(
                words.alias("words"), template.alias("template"), bounds.alias("bounds")
            )

        return let(
            F.filter(F.sequence(F.lit(0), F.size(words)), is_boundary), build_struct
        )

    def canonicalise_tokens(raw_tokens: Column) -> Column:
        normalised = F.transform(
            raw_tokens, lambda token: F.lower(F.ltrim(token, F.lit(_JOINT_CHARACTERS)))
        )
        return let(
            normalised,
            lambda words: let(
                F.zip_with(raw_tokens, words, to_template_token),
                partial(build_template, raw_tokens, words),
            ),
        )

    token_pattern = F.lit(rf"(?:\G(?:{_JOINT}))?(?:{_TOKEN})")
    return let(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), token_pattern, 0),
        canonicalise_tokens,
    )
