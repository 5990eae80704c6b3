"""Labelled training data for the tagger, from user annotations or from corpus text with synthetic values."""

import random
import string
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, length, lit, substring

from flagfall.llm.pii.patterns import PII_KINDS, Span
from flagfall.llm.support.rows import bounded_sample, uniform

EXCERPT_LENGTH = 200
DEFAULT_CONTEXT_TEXT = "Please write to us at the office, or call at noon. The meeting starts at ten on the dot (as we agreed)."

# Templates for synthetic values. Placeholders: # is a digit, ~ a hex digit, {w} a word from the surrounding text,
# {n} an integer up to 255 and {t} a top-level domain.
PII_TEMPLATES = {
    "email": (
        "{w}@{w}.{t}",
        "{w}.{w}@{w}.{t}",
        "{w}_{w}@{w}-{w}.{t}",
        "{w}##@{w}.{t}",
        "{w}.{n}@{w}#.{w}.{t}",
        "{w}+{w}@mail.{w}.{t}",
        "{w}.{n}@example.{t}",
        "{w}[at]{w}[dot]{t}",
        "{w}(at){w}.{t}",
    ),
    "ip": (
        "{n}.{n}.{n}.{n}",
        "{n}.{n}.{n}.{n}",
        "10.#.#.{n}",
        "{n}[.]{n}[.]{n}[.]{n}",
        "2###:~~~:~~~~:~~::~~~~:~~~",
    ),
    "card": (
        "################",
        "###############",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "+#-###-###-####",
        "+## # ## ## ## ##",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
    ),
}
# Hard negatives that resemble PII: dates, times, amounts, versions, URLs and hashes.
NON_PII_TEMPLATES = (
    "#",
    "{n}",
    "19##",
    "#####",
    "#######",
    "20##-##-##",
    "##/##/20##",
    "##.##.20##",
    "19##-20##",
    "##:##",
    "##:##:##",
    "$#,###.##",
    "#,###,###",
    "{n}.#%",
    "#.#",
    "#.#.",
    "v#.##.#",
    "#.#.#",
    "#.#####",
    "({n})",
    "[{n}]",
    "{n}-{n}",
    "{w}-#.#",
    "{w}##",
    "@{w}",
    "{w} @ {w}",
    "www.{w}.{t}",
    "https://{w}.{t}/{w}",
    "{w}.{w}",
    "{w}_{w}",
    "{w}-{w}",
    "{w}({w})",
    "{n} {n} {n} {n}",
    "~" * 8,
    "~" * 32,
    '{w} = "' + "~" * 40 + '"',
    "~~~~~~~~-~~~~-~~~~-~~~~",
)
TOP_LEVEL_DOMAINS = ("com", "com", "org", "net", "edu", "io", "de", "fr", "es", "co.uk")


class Example(NamedTuple):
    text: str
    spans: list[Span]


def load_annotated_examples(
    annotations: DataFrame, max_rows: int = 20_000
) -> list[Example]:
    """Collect up to ``max_rows`` examples from the ``text`` and ``spans`` (array of (kind, start, end)) columns."""
    rows = bounded_sample(
        annotations.select("text", "spans").dropna(subset="text"), max_rows, "text"
    ).collect()
    return [
        Example(row.text, [Span(*span) for span in row.spans or []]) for row in rows
    ]


def generate_synthetic_examples(
    docs: DataFrame, max_documents: int = 3000, count: int = 12_000
) -> list[Example]:
    """Generate examples by inserting synthetic values into excerpts of up to ``max_documents`` unlabelled documents.

    Words containing a digit or an @ are removed from the excerpts first, as they might be unlabelled PII.
    """
    start = (
        uniform("excerpt", "doc_id") * greatest(length("text") - EXCERPT_LENGTH, lit(0))
    ).cast("int") + 1
    sample_df = bounded_sample(docs.select("doc_id", "text"), max_documents, "doc_id")
    excerpts = [
        row[0]
        for row in sample_df.select(substring("text", start, EXCERPT_LENGTH)).collect()
        if row[0]
    ]
    return generate_examples_from_excerpts(excerpts, count)


def generate_examples_from_excerpts(excerpts: list[str], count: int) -> list[Example]:
    excluded_chars = set(string.digits + "@")
    contexts = [
        [word for word in text.split(" ") if excluded_chars.isdisjoint(word)]
        for text in [DEFAULT_CONTEXT_TEXT, *excerpts]
    ]
    rng = random.Random(0)
    return [_generate_example(rng.choice(contexts), rng) for _ in range(count)]


def _generate_example(context: list[str], rng: random.Random) -> Example:
    words = [word for word in context if word.isalpha() and len(word) <= 16] or ["name"]
    segments: list[tuple[str, str | None]] = [(word, None) for word in context]
    for _ in range(rng.randrange(7)):
        kind = rng.choice(PII_KINDS) if rng.random() < 0.5 else ""
        value = _fill_template(
            rng.choice(PII_TEMPLATES.get(kind, NON_PII_TEMPLATES)), words, rng
        )
        segments.insert(rng.randint(0, len(segments)), (value, kind))

    text, spans = "", []
    for segment, kind in segments:
        prefix, suffix = _sample_punctuation(rng) if kind is not None else ("", "")
        text += prefix
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(segment)))
        text += f"{segment}{suffix} "
    return Example(text[:-1], spans)


def _fill_template(template: str, words: list[str], rng: random.Random) -> str:
    choices = {
        "#": string.digits,
        "~": "0123456789abcdef",
        "{n}": range(256),
        "{t}": TOP_LEVEL_DOMAINS,
        "{w}": words,
    }
    for placeholder, values in choices.items():
        first, *rest = template.split(placeholder)
        template = first + "".join(f"{rng.choice(values)}{part}" for part in rest)
    return template


def _sample_punctuation(rng: random.Random) -> tuple[str, str]:
    """Return a random (prefix, suffix) pair of punctuation to surround a value."""
    draw = rng.random()
    if draw < 0.6:
        return "", ""
    if draw < 0.8:
        return "", rng.choice(".,.,;:!?")
    if draw < 0.9:
        return rng.choice([("(", ")"), ("<", ">"), ('"', '"'), (":", ""), ("=", "")])
    return "", rng.choice("!?*#$%&|~") * rng.randint(1, 3)
