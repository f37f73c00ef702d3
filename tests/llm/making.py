"""Synthetic test corpora. None of the text is real."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from galewatch.llm.linking import CHUNK_ITEMS_KEY
from galewatch.llm.shards import FAN_OUT_KEY, SHARD_RECORDS_KEY
from galewatch.session import session_setting
from galewatch.storage.workspace import BROADCAST_ROWS_SETTING, create_local_dataframe

Document = tuple[int | None, str | None]

# Column names the operators use internally, added to test inputs to catch name collisions.
CLASHING_COLUMNS = (
    "score size label item shard key bucket words original count n_links component_id text_hash spans weight "
    "repeats ids quality a.b"
).split()

_STOP_WORDS = "the of and to in a is that".split()


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate pronounceable pseudo-words mixed with about 30% stop words."""

    def random_word() -> str:
        return "".join(
            rng.choice("bdklmnprstv") + rng.choice("aeiou")
            for _ in range(rng.randint(1, 3))
        )

    suffixes = [""] * 12 + [",", "."]
    return [
        (rng.choice(_STOP_WORDS) if rng.random() < 0.3 else random_word())
        + rng.choice(suffixes)
        for _ in range(n_words)
    ]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    words = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return words


def make_edge_case_documents(first_id: int = 9000) -> list[Document]:
    """Return null, empty, blank, unusual and very long texts, duplicate rows and ids, and null and extreme ids."""
    rng = random.Random(99)
    duplicate_text = " ".join(generate_words(rng, 70))
    texts = [
        None,
        "",
        " \t\r\n\v\f ",
        "one",
        "ONE",
        "two words",
        "!!! ???",
        "nul\0byte",
        "a b c d",
    ]
    texts += [
        "Ünïcode ΣΑΣ İi 漢字 🙂👩‍👩‍👧 é",
        "x" * 300_000,
        "again " * 3000,
        " ".join(generate_words(rng, 60_000)),
    ]
    rows: list[Document] = list(enumerate(texts, first_id))
    rows += [(first_id + 50, duplicate_text)] * 3 + [
        (first_id + 50, " ".join(generate_words(rng, 70)))
    ]
    return [
        *rows,
        (None, " ".join(generate_words(rng, 60))),
        (None, None),
        (-(2**63), "lowest id"),
        (2**63 - 1, "highest id"),
    ]


def make_corpus(
    spark: SparkSession,
    rows: Sequence[Document],
    sources: Sequence[str | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame with extra columns that collide with the operators' internal column names."""
    sources = sources or [(None, "web", "books")[n % 3] for n in range(len(rows))]
    extra_schema = ", ".join(f"`{name}` string" for name in CLASHING_COLUMNS)
    full_rows = [
        (*row, source, *CLASHING_COLUMNS) for row, source in zip(rows, sources)
    ]
    return create_local_dataframe(
        spark, full_rows, f"doc_id bigint, text string, source string, {extra_schema}"
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def reference_components(
    ids: Sequence[int | None], adjacency: Sequence[Sequence[bool]]
) -> list[tuple[int, int | None]]:
    """Return each row's number of links to other rows and the minimum id in its connected component."""
    neighbours = [
        {j for j, linked in enumerate(row) if linked and j != i}
        for i, row in enumerate(adjacency)
    ]
    components = []
    for start, adjacent in enumerate(neighbours):
        visited, frontier = {start}, {start}
        while frontier := set().union(*(neighbours[i] for i in frontier)) - visited:
            visited |= frontier
        components.append(
            (
                len(adjacent),
                min((ids[i] for i in visited if ids[i] is not None), default=None),
            )
        )
    return components


@contextmanager
def as_if_large(spark: SparkSession, shard_records: int = 3000) -> Iterator[None]:
    """Force the large-input code paths on small data: no broadcasts, multi-stage shuffles, hot keys and tiling."""
    settings = {
        BROADCAST_ROWS_SETTING: 0,
        SHARD_RECORDS_KEY: shard_records,
        FAN_OUT_KEY: 4,
        CHUNK_ITEMS_KEY: 16,
    }
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(session_setting(spark, name, value))
        yield
