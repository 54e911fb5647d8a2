"""Generate a small labelled training set for the PII tagger. All values are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from assaylake.llm.spans import SPANS_SCHEMA, Span
from assaylake.sources.frames import create_local_df

# Context templates for each PII kind, plus hard negatives that only resemble PII.
PHRASE_TEMPLATES = """\
my name is {name}|My name is {name} and|Mr. {name}|Mrs. {name}|Ms. {name}|Dr. {name}|Prof. {name}|Dear {name},
Name: {name}|please contact {name}|Contact {name} at|signed by {name}|written by {name}|Regards, {name}
Herr {name}|Frau {name}|Mme {name}|Monsieur {name}|Sra. {name}|patient {name} was|ask for Mr {name}
lives at {address}|Address: {address}|send it to {address}|{address}|moved to {address} in|at {address},
born on {birthdate}|born {birthdate}|date of birth: {birthdate}|DOB {birthdate}|birthday is {birthdate}
SSN {ident}|social security number {ident}|{ident}|passport number {passport}|Passport: {passport}
account {account}|IBAN {account}|{account}|paid with {account}|card {account}
call {tel}|phone: {tel}|Tel. {tel}|{tel}|reach me at {tel}|call me on {tel}
published on {date}|on {date} the|updated {date}|since {date}|{date}|in {title}|the {title} is|by {title}|at {title}
under the {title} License, Version {version}|{title}|is {title}|for {title}|version {version}|page {number}
about {number} people|{number} {title}|order number {number}|in {year}|{year}-{year}|the name of the
contact us|the patient was|was born in {title}|call it|the street|an account of|Dear me
SSN: {ident}|ssn={ident}|tel:{tel}|mobile={tel}|dob={birthdate}|iban={account}|page={number}|version:{version}
please contact {body}|Contact {body} at|written by {body}|signed by {body}|Dear {body},|Regards, {body}|Name: {body}"""
# Suffixes and prefixes of organisation and department names.
ORG_SUFFIXES = "Department Group Inc Institute Labs Ltd Office Research Sales Service Services Support Team University".split()
ORG_PREFIXES = "Customer Technical National".split()
MONTHS = "January February March April May June July August September October November December".split()
STREET_SUFFIXES = "Street St. Avenue Ave Road Rd Lane Drive Boulevard Court Way".split()
COMMON_WORDS = "the of and to a in is that it for on with as by at was be this from are or an".split()

# In these formats, 9 is a placeholder for any digit and A for any uppercase letter.
SLOT_FORMATS = {
    "ident": ["999-99-9999"],
    "passport": ["A99999999", "AA9999999", "999999999"],
    "account": [
        "9999999999999999",
        "9999-9999-9999-9999",
        "9999 9999 9999 9999",
        "AA99999999999999999999",
    ],
    "tel": [
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
        "099 9999 9999",
        "09999 999999",
    ],
    "version": ["9.9", "9.9.9", "9", "99.9"],
    "number": ["9", "99", "999", "9999", "99999", "9,999", "99%"],
    "year": ["1999", "2019"],
}
SLOT_LABELS = {
    kind: kind for kind in ("name", "address", "birthdate", "ident", "account", "tel")
} | {"passport": "ident"}


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))


def _random_slot_value(slot: str, rng: random.Random) -> str:
    if slot in SLOT_FORMATS:
        charsets = {"9": string.digits, "A": string.ascii_uppercase}
        return "".join(
            rng.choice(charsets.get(char, char))
            for char in rng.choice(SLOT_FORMATS[slot])
        )
    capitalised = " ".join(
        _random_word(rng).title() for _ in range(rng.choice([1, 2, 2, 2, 3]))
    )
    if slot == "address":
        return f"{rng.randint(1, 10 ** rng.randint(1, 4))} {_random_word(rng).title()} {rng.choice(STREET_SUFFIXES)}".rstrip(
            "."
        )
    if slot == "body":
        prefix = rng.choice(
            [
                rng.choice(ORG_PREFIXES),
                _random_word(rng).title(),
                _random_word(rng).title(),
            ]
        )
        return f"{prefix} {rng.choice(ORG_SUFFIXES)}"
    if slot in ("name", "title"):
        return capitalised
    day = rng.randint(1, 28)
    month = rng.randint(1, 12)
    year = rng.randint(1940, 2024)
    month_name = MONTHS[month - 1]
    numeric_dates = [f"{year}-{month:02}-{day:02}", f"{day}/{month}/{year}"]
    return rng.choice(
        [*numeric_dates, f"{day} {month_name} {year}", f"{month_name} {day}, {year}"]
    )


def _random_filler_word(rng: random.Random) -> str:
    """Return a filler word. Cue words are mixed in so the model does not treat a cue alone as proof of PII."""
    cue = rng.choice([*STREET_SUFFIXES, "dr", "ms", "tel"]).lower().strip(".")
    return rng.choices([_random_word(rng), rng.choice(COMMON_WORDS), cue], [10, 7, 1])[
        0
    ]


def _random_filler_text(rng: random.Random) -> str:
    """Return a few words without PII, occasionally with title case, uppercase, repeated words or symbols."""
    words = [_random_filler_word(rng) for _ in range(rng.randint(0, 6))]
    text = " ".join(
        word + rng.choices(["", ",", ".", "!!", " |", "###"], [30, 3, 4, 1, 1, 1])[0]
        for word in words
    )
    text = re.sub(r"\. (\w)", lambda match: match[0].upper(), text)
    repeated_text = " ".join(
        [_random_filler_word(rng).title()] * rng.randint(2, 9) + words[:1]
    )
    return rng.choices(
        [text, text.capitalize(), text.title(), text.upper(), repeated_text],
        [10, 4, 2, 1, 1],
    )[0]


def example(template: str, rng: random.Random) -> tuple[str, list[Span]]:
    """Fill the template with synthetic values, surround it with filler, and return the text and its PII spans."""
    text, spans = _random_filler_text(rng) + " ", []
    for literal, slot, *_ in string.Formatter().parse(template):
        text += literal
        if slot:
            start = len(text)
            text = text + _random_slot_value(slot, rng)
            spans += (
                [(SLOT_LABELS[slot], start, len(text))] if slot in SLOT_LABELS else []
            )
    suffix = _random_filler_text(rng)
    punctuation = (
        ""
        if text.endswith(",")
        else "." if suffix[:1].isupper() else rng.choice(["", "", ",", "."])
    )
    return f"{text}{punctuation} {suffix}", spans


def generate_labelled_examples(
    spark: SparkSession, examples_per_template: int = 30, seed: int = 0
) -> DataFrame:
    """Return a DataFrame of synthetic examples for every template, with ``text`` and ``spans`` columns."""
    rng = random.Random(seed)
    rows = [
        example(template, rng)
        for template in re.split(r"[|\n]", PHRASE_TEMPLATES)
        for _ in range(examples_per_template)
    ]
    return create_local_df(
        spark, rows, StructType.fromDDL(f"text string, spans {SPANS_SCHEMA}")
    )
