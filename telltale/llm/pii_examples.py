"""A small labelled dataset for bootstrapping a PII tagger until a team has annotated its own data.

It combines hand-labelled and generated sentences. All names, numbers and secrets are synthetic.
"""

import random
import string
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from telltale.llm.pii_patterns import Span
from telltale.llm.pii_sentences import (
    GIVEN_NAMES,
    LABELLED_SENTENCES,
    parse_labelled_sentence,
)
from telltale.plans.pinned import create_local_table

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
# Context phrases and value formats per PII kind. In a format, 9 is a digit, X an uppercase letter, Z an uppercase
# letter or digit, H a hexadecimal digit, S a rare symbol, W a capitalised word and w a lowercase word.
PII_TEMPLATES = {
    "name": (
        "Mr. {}|Mrs. {}|Ms. {}|Dr. {}|Prof. {}|Mr {}|Herr {}|Frau {}|Monsieur {}|Madame {}|Señor {}|Señora {}|"
        "Dear {},|my name is {}|My name is {}.|Name: {}|Author: {}|signed by {}|written by {}|Regards, {}|contact {}",
        "W W|W W|W W|W X. W|W W-W|W",
    ),
    "address": (
        "lives at {}|Address: {}|ship to {}|at {}|{}",
        "99 W Street|999 W Avenue|9 W Road|9999 W W Lane|99 W Drive|999 W St|9999 W Ave|99 W Boulevard",
    ),
    "local_phone": (
        "call {}|Phone: {}|Tel. {}|mobile {}|fax {}|{}",
        "(999) 999-9999|999-999-9999|999.999.9999|099 9999 9999",
    ),
    "national_id": ("SSN {}|SSN: {}|social security number {}|{}", "999-99-9999"),
    "birth_date": (
        "born on {}|born {}|DOB: {}|date of birth {}|birthday {}",
        "9999-99-99|99/99/9999|99.99.9999",
    ),
    "secret": (
        'password={}|password: {}|passwd {}|token = "{}"|token={}|secret: {}|secret = "{}"|api_key={}|Bearer {}',
        "|".join(
            letter * length for letter in "HZ" for length in (10, 14, 18, 20, 32, 40)
        ),
    ),
}
# Hard negatives: formats that resemble PII but aren't.
NEGATIVE_TEMPLATES = (
    "W W|W W W|the W W|in W|W of W W|W W is W|by W W|on 9999-99-99|99/99/9999|99.99.9999|in 9999|version 9.9.|"
    "page 99|999 w|99 W w|9.99|$9,999|99%|9999-9999|XX XX-XX 9.9.|XXX W W W|XXXXX!! XXX!!|w = 99|w=w|w: W|"
    "commit HHHHHHHHHHHHHHHHHH|order 99999999|99:99|(9999)|99.999.99.999|9999999999999999|w.99@w9.w.w|"
    "the name of w|the street|a token w|the secret w|a password w|born in W|dear w|contact w|w### w$$$|"
    "W W W W W W W W W W W W|W W W W W W W W W W W W W W W W W W|W. W. W. W. W. W. W. W.|W, W, W, W, W, W, W,|"
    "w. X. W.|w. W. X. W w|w. W. W w|w. W W w|w. W W. W|X. X. X. X. X. X.|X X X X X X X X|XXX W W W, w 9.|W-W W"
)
# Full-line titles that start like a sentence about a person.
TITLE_TEMPLATES = "W W|W W.|W W. W w|W W w w w.|W W, w w w"
FUNCTION_WORDS = "a and as at by for in is it my of on the to was with".split()
PLACEHOLDER_ALPHABETS = {
    "9": string.digits,
    "X": string.ascii_uppercase,
    "Z": string.ascii_uppercase + string.digits,
    "H": "0123456789abcdef",
    # Enough distinct pictographs that the tagger treats each as an out-of-vocabulary symbol.
    "S": "".join(map(chr, range(0x1F300, 0x1F650))),
}


def build_seed_examples(
    spark: SparkSession, count: int = 2400, seed: int = 0
) -> DataFrame:
    """Return synthetic sentences as ``text``, with their PII annotations as ``spans``.

    Includes ``count`` generated examples, two thirds of them hard negatives, plus half as many hand-labelled ones.
    """
    examples = [
        *generate_synthetic_examples(count, seed),
        *augment_sentences(count // 2, seed),
    ]
    rows = [(text, [span._asdict() for span in spans]) for text, spans in examples]
    return create_local_table(spark, rows, f"text string, spans {SPANS_TYPE}")


def augment_sentences(count: int, seed: int) -> Iterator[tuple[str, list[Span]]]:
    """Cycle through the hand-labelled sentences, replacing most names so the tagger learns their contexts."""
    rng = random.Random(seed)

    def replace_name(kind: str, value: str) -> str:
        if kind != "name" or rng.random() < 0.15:
            return value
        random_names = [
            "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))).title()
            for _ in range(2)
        ]
        return f"{rng.choice(GIVEN_NAMES) if rng.random() < 0.8 else random_names[0]} {random_names[1]}"

    return (
        parse_labelled_sentence(
            LABELLED_SENTENCES[index % len(LABELLED_SENTENCES)], replace_name
        )
        for index in range(count)
    )


def generate_synthetic_examples(
    count: int, seed: int
) -> Iterator[tuple[str, list[Span]]]:
    rng = random.Random(seed)

    def generate_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))

    def expand_placeholder(symbol: str) -> str:
        if symbol in "Ww":
            return generate_word().title() if symbol == "W" else generate_word()
        return rng.choice(PLACEHOLDER_ALPHABETS.get(symbol, symbol))

    def generate_value(formats: str) -> str:
        return "".join(map(expand_placeholder, rng.choice(formats.split("|"))))

    def generate_filler() -> list[str]:
        generators = (
            lambda: rng.choice(FUNCTION_WORDS),
            lambda: generate_value("w|w|w|w|w,|w. W w|S"),
        )
        return [rng.choice(generators)() for _ in range(rng.randint(0, 3))]

    def generate_negative() -> str:
        if rng.random() < 0.9:
            return generate_value(NEGATIVE_TEMPLATES)
        repeated_token = rng.choice(
            [generate_word(), generate_word() * 3, rng.choice(FUNCTION_WORDS)]
        ) + rng.choice(["", "", ".", ","])
        # Long runs are needed to teach the tagger that weak per-token evidence shouldn't accumulate into a span.
        length = 250 if rng.random() < 0.25 else rng.randint(3, 20)
        return " ".join(
            [repeated_token.title() if rng.random() < 0.7 else repeated_token] * length
        )

    for _ in range(count // 3):
        kind = rng.choice(list(PII_TEMPLATES))
        phrases, formats = PII_TEMPLATES[kind]
        prefix, suffix = rng.choice(phrases.split("|")).split("{}")
        before = " ".join([*generate_filler(), prefix])
        value = generate_value(formats)
        after = " ".join([suffix or rng.choice(["", "", ",", "."]), *generate_filler()])
        yield before + value + after, [
            Span(kind, len(before), len(before) + len(value))
        ]
        for _ in range(2):
            yield (
                generate_value(TITLE_TEMPLATES)
                if rng.random() < 0.08
                else " ".join(
                    [*generate_filler(), generate_negative(), *generate_filler()]
                )
            ), []
