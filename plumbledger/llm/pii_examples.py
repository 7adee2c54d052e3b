"""Synthetic annotated examples for bootstrapping a PII model when no labelled data exists.

Sentences with fake names, addresses and secrets are inserted between the words of real documents,
which teach the model what ordinary text in the corpus looks like.
"""

from __future__ import annotations

import random
import re
import string

from plumbledger.llm.pii_features import LEXICON

# The first template in each group introduces an entity; the rest may mention it again without a cue.
PII_TEMPLATES = [
    ["{Title}. {last} will call.", "{last}", "Later {last} left.", "{LAST}"],
    ["{Title} {full}", "{first}", "{last},", "{full}"],
    ["{Title}. {full},", "{last}", "{full}.", "\n{last}"],
    ["\n{Greeting} {first},", "{first}", "Ask {first}.", "{first_numbered}"],
    ["{Greeting} {Title}. {last},\n", "{last}", "{last}."],
    ["{Greeting},\n{full}\n", "{first}", "{full}"],
    ["my {naming} {copula} {full}.", "{first}", "{LAST}", "{full}"],
    ["{Naming}: {full}\n", "{last}", "\n{first}"],
    ["{naming} {full}", "{first}", "{last}"],
    ["at {address}", "{address},"],
    ["{address}.", "\n{address}\n"],
    ["{credential}={secret}", "{secret}"],
    ['{credential} = "{secret}"', "{secret}"],
    ["{Credential}: {secret}\n", "api_{credential}={secret}"],
    ["the {credential} {copula} {secret}", "{secret}."],
    ["{Greeting} {Plain},", "{Plain}"],
    [
        "the {naming} {plain}",
        "a {credential}",
        "{naming} {copula}",
        "the {street}",
        "{title}",
    ],
    ["{greeting}", "{credential}.", "{naming}.", "{number}", "{code}", "in {number}."],
]

# Hard negatives added to every example: non-PII tokens that resemble PII but have no cue.
NEGATIVE_TEMPLATES = [
    "{thing}",
    "{THING}",
    "{thing},",
    "{thing}.",
    "{thing} {thing}",
    "\n{thing}",
    "{code}",
]

# Maps each PII placeholder to its kind.
_PLACEHOLDER_KINDS = dict.fromkeys(
    ["first", "first_numbered", "last", "LAST", "full"], "name"
)
_PLACEHOLDER_KINDS |= {"address": "address", "secret": "secret"}

Span = tuple[str, int, int]


def generate_annotated_example(
    background: str, seed: int, n_groups: int = 3
) -> tuple[str, list[Span]]:
    """Insert filled templates into `background`; return the text and (kind, start, end) PII spans."""
    rng = random.Random(seed)
    parts: list[list[tuple[str | None, str]]] = [
        [(None, word)] for word in background.split(" ")
    ]
    for intro, *mentions in [
        *rng.sample(PII_TEMPLATES, n_groups),
        *[NEGATIVE_TEMPLATES] * n_groups,
    ]:
        values = _generate_fake_values(rng)
        for template in [intro, *rng.choices(mentions, k=rng.randrange(4))]:
            pieces = enumerate(re.split(r"\{(\w+)\}", template))
            filled = [
                (_PLACEHOLDER_KINDS.get(p), values[p]) if n % 2 else (None, p)
                for n, p in pieces
            ]
            parts.insert(rng.randint(0, len(parts)), filled)
    text, spans = "", []
    for part in parts:
        for kind, piece in part:
            if kind:
                spans.append((kind, len(text), len(text) + len(piece)))
            text += piece
        text += "" if text.endswith("\n") else " "
    return text, spans


def _generate_fake_values(rng: random.Random) -> dict[str, str]:
    def random_word() -> str:
        syllables = range(rng.randint(2, 4))
        return "".join(
            rng.choice("bdgklmnrstv") + rng.choice("aeiou") for _ in syllables
        )

    def sample_lexicon(kind: str) -> str:
        return rng.choice(LEXICON[kind].split())

    def random_code() -> str:
        alphabet = rng.choice(
            ["0123456789abcdef", string.ascii_letters + string.digits]
        )
        return "".join(rng.choices(alphabet, k=rng.choice([6, 10, 16, 38]))) + "a1"

    def random_name(max_words: int) -> str:
        return " ".join(random_word().title() for _ in range(rng.randint(1, max_words)))

    first = random_word().title()
    last = random_word().title()
    number = str(rng.randint(1, 999))
    street_suffix = sample_lexicon("street after").title()
    street_prefix = sample_lexicon("street before")
    street = rng.choice(
        [
            f"{number} {random_name(2)} {street_suffix}",
            f"{random_name(1)} {street_suffix} {number}",
            f"{number} {street_prefix} {random_name(2)}",
            f"{street_prefix.title()} {random_name(2)} {number}",
        ]
    )
    cues = {
        kind: sample_lexicon(kind)
        for kind in ("title", "greeting", "naming", "copula", "plain")
    }
    cues |= {"credential": sample_lexicon("secret"), "street": street_suffix.lower()}
    return {
        **cues,
        **{kind.title(): cue.title() for kind, cue in cues.items()},
        "first": first,
        "first_numbered": first + number[:2],
        "last": last,
        "LAST": last.upper(),
        "full": f"{first} {last}",
        "address": street
        + rng.choice(["", f", {rng.randint(10000, 99999)} {random_name(1)}"]),
        "thing": (distractor := random_word()).title(),
        "THING": distractor.upper(),
        "secret": random_code(),
        "code": random_code(),
        "number": number,
    }
