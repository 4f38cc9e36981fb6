"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import make_df, collect_records

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at".split(),
    "de": "sch ung keit ver ach ein ä ö pf tz ich".split(),
    "fr": "eau oi é que eux ment ç aux ê ier elle".split(),
    "es": "ción ñ ado rr ll ue os ja í ó ez".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "One  TWO",
    " leading and trailing \n",
    "tab\tsplit\vwords\fand\rmore",
    "no break em\u0085next   line　 end",
    "ÄÖÜ İstanbul ΣΊΣΥΦΟΣ é ́x ﬁ 語語語 😀😀 \x00 nul",
    "▁marks ▁ and▁ <s></s> <|endoftext|> it's, 3.14... a,b.c",
    "x" * 20_000,
    "same line\nsame line\n\n \n \nsame line\r\nsame line ",
    "la " * 70,
]


def generate_words(r: random.Random, n: int, lang: str = "en") -> list[str]:
    return ["".join(r.choices(SYLLABLES[lang], k=r.randint(1, 4))) for _ in range(n)]


def prose(r: random.Random, n: int, lang: str = "en") -> str:
    return "".join(
        word + r.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        for word in generate_words(r, n, lang)
    ).rstrip()


def junk(r: random.Random, n: int) -> str:
    words = generate_words(r, n)
    return r.choice(
        [
            "### ".join(words),
            " | ".join(words),
            "!! ".join(words).upper(),
            " ".join(sorted(words[:4] * n)),
        ]
    )


def inject_insults(r: random.Random, text: str) -> str:
    """Replace roughly one word in 25 with a synthetic insult."""
    words = text.split(" ")
    for index in r.sample(range(len(words)), 2 + len(words) // 25):
        words[index] = r.choice(
            ["grub", "Blockwit,", "zounder", "zounders", "zoundering"]
        )
    return " ".join(words)


def perturb_text(r: random.Random, text: str, n_changes: int) -> str:
    words = text.split(" ")
    for index in r.sample(range(len(words)), n_changes):
        words[index] = f"new{r.randrange(10**9)}"
    return " ".join(words)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses, plus one whose name needs quoting."""
    return df.withColumns(
        {name: create_map(lit("own"), lit(1)) for name in (*names, "odd.name")}
    )


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    return {row[id_column]: row for row in collect_records(df)}


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return {node: min(component) for node, component in components.items()}
