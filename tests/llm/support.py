"""Small test corpora. All texts are synthetic."""

import random

from tests.support import frame

DOCS_SCHEMA = "doc_id bigint, text string"
FULL_DOCS_SCHEMA = f"{DOCS_SCHEMA}, lang string, source string, n_chars bigint"

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qi ro su ta".split()
_COMMON_WORDS = "the of and to in is".split()


def generate_words(seed, n_words):
    """Return a reproducible list of synthetic words mixed with common English words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(n_words)
    ]


def text(seed, n_words):
    return " ".join(generate_words(seed, n_words))


def replaced(words, positions, prefix="x"):
    return [f"{prefix}{i}" if i in positions else word for i, word in enumerate(words)]


def create_numbered_docs(spark, texts):
    return frame(spark, list(enumerate(texts)), DOCS_SCHEMA)


LONG_TEXT = text("long", 200_000)

# Nulls in every column, blank and very long texts, a duplicate row, and one ID with two texts.
EDGE_CASE_ROWS = [
    (1, None, "en", "a", None),
    (2, "", None, "a", 0),
    (3, " \t\n", "en", None, 3),
    (None, text("no id", 60), None, None, None),
    (4, text("twice", 60), "en", "a", 1),
    (4, text("twice", 60), "en", "a", 1),
    (5, text("one", 60), "en", "b", 1),
    (5, text("other", 60) + " 😀\0 İ", "en", "b", 1),
    (6, LONG_TEXT, "en", "b", 1),
    (-(2**63), "x" * 100_000, "zz", "b", 1),
]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = """row key score draw place n copy quantile digest_a class_id n_links spans matches words
    common kept start text_hash origin label seed size rate a.b""".split()


def create_edge_case_docs(spark):
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    return frame(
        spark,
        [(*row, *CONFLICTING_COLUMNS) for row in EDGE_CASE_ROWS],
        f"{FULL_DOCS_SCHEMA}, {extra_schema}",
    )


def create_empty_docs(spark):
    return frame(spark, [], FULL_DOCS_SCHEMA)
