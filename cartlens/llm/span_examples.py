"""Generate synthetic training examples for the span tagger from PII and hard-negative templates.

All values are synthetic. Teams with their own annotated text can pass it to ``fit_tagger`` alongside these examples.
"""

import random
import re
import string
from functools import cache

from cartlens.llm.span_tagger import (
    GIVEN_NAMES,
    SECRET_WORDS,
    TITLES,
    Span,
    SpanTagger,
    fit_tagger,
    luhn_sums,
)

# In a template, # is a random digit and {name} is sampled from _FIELD_GENERATORS. Angle quotes delimit the entity.
PII_TEMPLATES = {
    "mailbox": (
        *["«{user}@{domain}»"] * 3,
        "<«{user}@{domain}»>",
        "mailto:«{user}@{domain}»",
        "«{user} [at] {word} [dot] {top}»",
        "«{user}(at){word}(dot){top}»",
        "«{user} (at) {word}.{top}»",
        "«{user}[at]{word}.{top}»",
        "«{user} at {word} dot {top}»",
        "«{user} AT {word} DOT {top}»",
    ),
    "host": (
        "«{byte}.{byte}.{byte}.{byte}»",
        "«{byte}.{byte}.{byte}.{byte}»",
        "«{byte}.{byte}.{byte}.{byte}»:####",
        "«2###:{quad}:{quad}:{quad}:{quad}:{quad}:{quad}:{quad}»",
        "«2###:{quad}::{quad}:{quad}»",
    ),
    "account": (
        "«{card}»",
        "«{card}»",
        "«{card}»",
        "«{iban} #### #### #### #### ##»",
        "«{iban}##################»",
    ),
    "telephone": (
        "«+# (###) ###-####»",
        "«+## ## #### ####»",
        "«+## ### #######»",
        "«+###########»",
        "«+#-###-###-####»",
        "«(###) ###-####»",
        "«###-###-####»",
        "«###.###.####»",
        "«0# ## ## ## ##»",
        "«0## #### ####»",
        "{call} «### ### ####»",
        "{call}: «###-####»",
        "{call} «0##########»",
    ),
    "ssn": ("«###-##-####»", "SSN «###-##-####»", "SSN: «#########»"),
    "secret": (
        '{key} = "«{code}»"',
        "{key}=«{code}»",
        "{key}: «{code}»",
        "{key} = «{code}»",
        "api_{key}='«{code}»'",
        "{key} is «{code}»",
        "Bearer «{code}»",
        "«AKIA{capitals}»",
        "{key}=«{letters}»",
        "{key}=«{letters}»",
        "{key} = «{letters}»",
        '{key}: "«{letters}»"',
        "{key}: «{letters}»",
        '{key} = "«{letters}»"',
        "api_{key}='«{letters}»'",
        "{key}: «{letters}»",
        "{key} is «{mixed}»",
        "Bearer «{mixed}»",
    ),
    "person": (
        "{title} «{Word}»",
        "{title}. «{Word} {Word}»",
        "{title} «{Word} {Word}»",
        "{title}. «{Word}»",
        "my name is «{Word} {Word}»",
        *["«{given} {Word}»"] * 4,
        *["{lead_in} «{Word} {Word}»"] * 4,
    ),
    "street": ("«{number} {Word} {road}»", "«{number} {Word} {Word} {road}»"),
}
HARD_NEGATIVE_TEMPLATES = (
    "Version #.#",
    "version #",
    "v#.##.#",
    "#.#.#",
    "{WORD} {WORD}-{WORD} #.#",
    "{Word} {Word}, {Word} #.#",
    "19##",
    "20##-0#-1#",
    "##/##/20##",
    "##.##.20##",
    "##:##",
    "##:##:##",
    "$###.##",
    "#,###,###",
    "##%",
    "19##-20##",
    "(20##)",
    "{number}",
    "{number} {number} {number}",
    "{number} {Word}",
    "{number} {Word} {Word}",
    "pp. ###-###",
    "#####",
    "########",
    "##########",
    "#.######",
    "ISBN 978-#-###-#####-#",
    "{no_card}",
    "{no_card}",
    "{no_card}",
    "{no_card}",
    "3##.{byte}.{byte}.{byte}",
    "{byte}.{byte}.{byte}.9##",
    "#.#.#.#.#",
    "commit {code}",
    "{code}",
    "{word}={number}",
    '{word} = "{word}#"',
    "{word}#",
    "{WORD}##",
    "@{word}",
    "# @ $#.##",
    "{title} {word}",
    "{title}. {word}",
    "{word} dot {word}",
    "name is {word}",
    "{key} {number}",
    "+##",
    "# + ## = ##",
    "https://{domain}/{word}/####",
    "{number} {Word}. {Word}",
    "{number} {Word}. {Word} {word}",
    "{number} {word}. {Word}",
    "{number}. {Word} {Word}",
    "{word}={letters}",
    '{word} = "{letters}"',
    '{word}: "{letters}"',
    "{word} = {letters}",
    "{word}='{letters}'",
    "{mixed}",
    "{word}: {letters}",
    "{key} {word}",
    "{key} is {word}",
    "{key}. {Word}",
    "{key}, {word}",
    "{word} {Word} {Word}",
    "{word}, {Word} {Word}",
    "{word}: {Word} {Word}",
    "{Word} {Word} {Word}",
    "{lead_in} {word}",
    "{given} {word}",
    "{word}. {Word} {Word}",
    "{Word}. {Word} {Word}",
    *["{plain} " * 15 + "{top}"] * 3,
    *["{plain} " * 15 + "{plain}"] * 2,
)
_CARD_LAYOUTS = (
    "#" * 16,
    "#" * 16,
    "#### #### #### ####",
    "####-####-####-####",
    "#### ###### #####",
    "#" * 15,
)


def _generate_word(draw: random.Random) -> str:
    return "".join(
        draw.choices(
            "aaeeeiioou" + string.ascii_lowercase + "éüñ", k=draw.randint(2, 9)
        )
    )


def _generate_code(draw: random.Random, alphabet: str, length: int) -> str:
    return "".join(
        draw.sample(
            [*draw.choices(alphabet, k=length - 1), draw.choice("234567")], length
        )
    )


def _generate_card_number(draw: random.Random, valid: bool) -> str:
    layout = draw.choice(_CARD_LAYOUTS)
    payload = "".join(draw.choices(string.digits, k=layout.count("#") - 1))
    digits = iter(
        payload
        + str((-luhn_sums(payload)[1] + (0 if valid else draw.randint(1, 9))) % 10)
    )
    return "".join(next(digits) if char == "#" else char for char in layout)


_FIELD_GENERATORS = {
    "word": _generate_word,
    "Word": lambda draw: _generate_word(draw).title(),
    "WORD": lambda draw: _generate_word(draw).upper(),
    "byte": lambda draw: str(draw.randrange(draw.choice((10, 100, 256, 256)))),
    "number": lambda draw: str(draw.randrange(1, 10 ** draw.randint(1, 4))),
    "quad": lambda draw: f"{draw.randrange(16 ** draw.randint(2, 4)):x}",
    "capitals": lambda draw: _generate_code(
        draw, string.ascii_uppercase + "234567", 16
    ),
    "code": lambda draw: _generate_code(
        draw,
        draw.choice(("0123456789abcdef", string.ascii_letters)),
        draw.choice((8, 12, 16, 18, 24, 32, 40, 64)),
    ),
    "mixed": lambda draw: "".join(
        draw.choices(string.ascii_letters, k=draw.choice((8, 12, 16, 24, 32)))
    ),
    "letters": (
        "{word}{word}",
        "{word}{word}",
        "{mixed}",
        "{mixed}",
        "{Word}{word}",
        "{WORD}{WORD}",
    ),
    "card": lambda draw: _generate_card_number(draw, True),
    "no_card": lambda draw: _generate_card_number(draw, False),
    "user": (
        "{word}",
        "{word}",
        "{word}.{word}",
        "{word}.##",
        "{word}##",
        "{word}_{word}",
        "{Word}.{Word}",
    ),
    "domain": ("{word}.{top}", "{word}#.{word}.{top}", "{word}-{word}.{top}"),
    "top": ("com", "org", "net", "edu", "de", "fr", "es", "io"),
    "iban": ("DE##", "GB##", "IE##"),
    "call": ("call", "phone", "Phone", "Tel", "tel", "fax", "mobile"),
    "road": ("Street", "Avenue", "Road", "Lane", "Drive", "Boulevard", "St", "Ave"),
    "key": SECRET_WORDS,
    "title": TITLES,
    "given": GIVEN_NAMES,
    "lead_in": (
        "Regards,",
        "Sincerely,",
        "signed by",
        "written by",
        "Name:",
        "Author:",
        "contact",
    ),
    "filler": (
        "{word}",
        "{word}",
        "{word},",
        "{word}. {Word}",
        "{Word}",
        "{Word}.",
        "{small}",
        "{small}",
        "{noise}",
    ),
    "plain": (*["{word}"] * 8, "{small}", "{small}", "{word},", "{word}. {Word}"),
    "small": ("at", "the", "of", "in", "is", "to"),
    "noise": (
        "{WORD}",
        "{WORD}!!",
        "{word}?",
        "|",
        "-",
        "*{word}*",
        '"{word}"',
        "({word})",
        "{word};",
        "{word}'s",
    ),
    "stop": ("", "", "", "", ".", ","),
}


def _fill_template(draw: random.Random, template: str) -> str:
    def expand_placeholder(match: re.Match) -> str:
        if not match[1]:
            return draw.choice(string.digits)
        field = _FIELD_GENERATORS[match[1]]
        return (
            field(draw) if callable(field) else _fill_template(draw, draw.choice(field))
        )

    return re.sub(r"#|\{(\w+)\}", expand_placeholder, template)


def generate_synthetic_examples(
    count: int = 3000, seed: int = 42
) -> list[tuple[str, list[Span]]]:
    """Generate annotated passages, each with two templated values among filler words. About half the values are PII."""
    draw, examples = random.Random(seed), []
    labelled_templates = [
        (kind, template)
        for kind, templates in (PII_TEMPLATES | {None: HARD_NEGATIVE_TEMPLATES}).items()
        for template in templates
    ]
    for _ in range(count):
        passage = _fill_template(draw, "{filler} " * draw.randint(0, 3))
        spans = []
        for kind, template in draw.choices(labelled_templates, k=2):
            # Follow a name with a lowercase word, since a capitalised one would be mistaken for part of the name.
            suffix = (
                "{stop} "
                + "{word} " * (kind == "person")
                + "{filler} " * draw.randint(0, 3)
            )
            passage += _fill_template(draw, template + suffix)
            if kind:
                spans.append((kind, passage.index("«"), passage.index("»") - 1))
                passage = passage.replace("«", "").replace("»", "")
        examples.append((passage, spans))
    return examples


@cache
def standard_tagger() -> SpanTagger:
    """Return the default tagger, trained only on synthetic examples. The result is deterministic across runs."""
    return fit_tagger(generate_synthetic_examples())
