"""Helpers for building small test corpora. All texts are synthetic."""

import random
from itertools import product

from pyspark.sql import functions as F

from tests.support import make_dataframe

_WORDS = [
    "".join(parts)
    for parts in product(["ka", "lo", "mi", "né", "su", "tor", "vel", "ün"], repeat=4)
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "one two",
    "tab\tand\x0bvertical\x0cfeed\r\nend ",
    "no\u00a0break \u2003em\u3000 wide\u0085 next\u2028 line \x1c sep",
    "It's they're  we'll   I'M 'sure' 12,345.6% $7 #8 a|b <c> d&e *",
    "ÉCOLE école İstanbul ẞ \u212aelvin ΟΔΟΣ é à ß è",
    "日本語の文章です。\n次の行。 😀👩\u200d👩\u200d👧 e\u0301",
    "nul\x00inside <|endoftext|> and  <|endoftext|>x<|endoftext|>\n\n <|endoftext",
    "x" * 5000,
]

# Extra input columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "document words lines faults passed kept clean_text text_hash removed new_text digest leader bands node "
    "content first row degree place so_far number length ids n_words _size _word _bits _lookup_digest"
).split()

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def words(seed, count):
    """Return `count` random words, deterministic for a given seed."""
    return random.Random(seed).choices(_WORDS, k=count)


def sentence(seed, count=12):
    """Return a single-line sentence of `count` random words."""
    return " ".join(words(seed, count)) + "."


def prose(seed, lines=8):
    """Return text with the given number of lines. Texts from different seeds have no lines in common."""
    return "\n".join(sentence(f"{seed}/{line_no}") for line_no in range(lines))


def corpus(spark, texts):
    """Create a documents DataFrame from texts (assigned IDs from 0) or (doc_id, text) tuples."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return make_dataframe(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df):
    """Add each column in CONFLICTING_COLUMNS, with its own name as a literal value."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
