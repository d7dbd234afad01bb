"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from itertools import accumulate
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.sources.tables import SCHEMAS, create_local_table

# Output and intermediate column names used by the operators, plus names that require quoting.
CONFLICTING_COLUMNS = """
    carried document row row_no kept score count draw position host topic line lines line_id
    fingerprint first rank length offset ids target pick stratum window turns part a.b x`y
""".split()


class TextGenerator:
    """Generates random sentences from a seeded vocabulary with Zipf-like word frequencies."""

    def __init__(self, seed: int, letters: str = ascii_lowercase, size: int = 2000):
        self.random = random.Random(seed)
        lengths = (self.random.randint(2, 9) for _ in range(size))
        self.vocabulary = ["".join(self.random.choices(letters, k=n)) for n in lengths]
        self.weights = list(accumulate(1 / (rank + 5) for rank in range(size)))

    def words(self, n_words: int) -> list[str]:
        return self.random.choices(self.vocabulary, cum_weights=self.weights, k=n_words)

    def text(self, n_words: int) -> str:
        words = self.words(n_words)
        sentences = (
            " ".join(words[start : start + 10]) for start in range(0, n_words, 10)
        )
        return " ".join(f"{sentence.capitalize()}." for sentence in sentences)

    def edited(self, text: str, n_edits: int) -> str:
        words = text.split(" ")
        for replacement in self.words(n_edits):
            words[self.random.randrange(len(words))] = replacement
        return " ".join(words)


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, lang[, source]]) rows."""

    def build_row(doc_id, text, lang="en", source="site"):
        return doc_id, text, lang, source, None if text is None else len(text)

    return create_local_table(
        spark, [build_row(*row) for row in rows], SCHEMAS["documents"]
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls in each column, empty, blank and long texts, and duplicate rows and IDs."""
    text_gen = TextGenerator(99)
    duplicate_row = (905, text_gen.text(80), "en", "site")
    return [
        (900, None, None, None),
        (901, "", "en", ""),
        (902, " \t\r\n\x0b\x0c\n", None, "site"),
        (903, "Ünï\u00a0cödé 東京 🙂 \x00 e\u0301\u2028x\x1cy İ", "en", None),
        (904, "\n".join(text_gen.text(1000) for _ in range(190)), "en", "site"),
        duplicate_row,
        duplicate_row,
        (905, text_gen.text(70), "de", "other"),
        (None, text_gen.text(60), "en", "site"),
        (None, None, None, None),
        (-(2**63), "one", "en", "site"),
        (2**63 - 1, "Two words", "en", "site"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column containing the literal `theirs` for each name in `CONFLICTING_COLUMNS`."""
    return df.select(
        "*", *[F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS]
    )


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan of `df` contains a Python, Pandas or Arrow operator."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
