"""Small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tallyhouse.sources.inputs import create_literal_df

SYLLABLES = "ka lo mi ter an us bel ró ñe schü tion ing e o ver da".split()
# Names that the operators use for their own intermediate and result columns.
CONFLICTING_COLUMN_NAMES = (
    "block bucket count digest group host identity ids key lane measures n_tokens node number"
    " offset page precedence row rule sketch start tie carried_0 a.b"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "x",
    "\x00\x00 nul\x00bytes \x00",
    "it's we'll I'D  two  spaces \n\n trailing  ",
    "before  <|endoftext|> after<|endoftext|><|endoftext|>.<|endoftext|",
    "no\u00a0break\u00a0 em\u2003 space\u3000 next\u0085 line é \u00a0 x",
    "日本語のテキスト、句読点。 Ελληνικά кириллица 👩‍👩‍👧 e\u0301",
    "1234567890 3.14, a,b a.,b ... !!! ====== aaaaaaaaaaaaa",
]


def generate_text(seed, num_words):
    """Generate sentences and lines of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return "".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0]
        for _ in range(num_words)
    ).strip()


def replace_random_words(text, seed, num_edits):
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows():
    """Build rows with edge-case texts, a very long text, and null, duplicate and extreme IDs."""
    duplicate_text = generate_text("twin", 90)
    null_id_text = generate_text("unnamed", 90)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (20, duplicate_text),
        (20, duplicate_text),
        (20, generate_text("namesake", 90)),
        (21, duplicate_text),
        (None, null_id_text),
        (None, null_id_text),
        (None, duplicate_text),
        (None, None),
        (-(2**63), generate_text("least", 70)),
        (2**62 + 1, generate_text("long", 60_000)),
    ]


def make_documents_df(spark, rows, partitions=3):
    return create_literal_df(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def with_conflicting_columns(df):
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def read_stored_rows(data_dir, table_name, *columns):
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def sort_rows(rows):
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def rank(doc_id):
    return float("inf") if doc_id is None else doc_id
