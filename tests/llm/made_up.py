"""Synthetic test documents. All texts, and the credentials in them, are fake."""

import random
import re
from collections.abc import Iterable, Sequence
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOC_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "row",
        "size",
        "words",
        "offset",
        "group",
        "node",
        "stream",
        "shard",
        "ids",
    ),
    *("n_words", "n_tokens", "kept", "version", "edits", "owner", "a.b", "back`tick"),
    *(
        "weight",
        "score",
        "rank",
        "runs",
        "collapsed",
        "longest",
        "fingerprint",
        "branches",
    ),
)

_SYLLABLES = "ka lo mi ne su ta ri ve do gu pe zi".split()


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def generate_text(seed: object, n_words: int) -> str:
    """Generate seeded random words, grouped into sentences and lines."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    separators = rng.choices([" ", ". ", ".\n"], [30, 3, 1], k=n_words)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def edited(text: str, seed: object, n_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [f"x{rng.random()}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def make_edge_case_docs() -> list[Doc]:
    """Build a corpus of regular documents, exact and near duplicates, and edge cases."""
    passage = generate_text("passage", 60)
    original = generate_text("original", 200)
    texts = [
        *[generate_text(seed, 25 + 3 * seed) for seed in range(80)],
        *[
            f"{generate_text(seed, seed % 9)} {passage}\t{generate_text(-seed, seed % 4)}"
            for seed in range(100, 110)
        ],
        *[edited(original, seed, seed // 2) for seed in range(24)],
        *[
            original.upper(),
            original.replace(" ", " \r\n"),
            original[:700],
            original[150:],
        ],
        *[
            None,
            None,
            "",
            "",
            " \t\n\x0b\x0c\r ",
            "one",
            "One",
            "two words",
            "two  WORDS\n",
        ],
        *[" ".join(passage.split()[:count]) for count in (4, 5, 8, 9, 12, 13, 14)],
        *[
            "la " * 9,
            "la " * 40,
            "la " * 41,
            "same line\n \nsame line\n \nsame line \n" * 8,
        ],
        "naïve Ünïcode ΟΔΟΣ İstanbul é ́x 漢字 🙂🙂 a  b   c\u0085 \x1c \x00",
        "it's  <|endoftext|>we'll<|startoftext|> <|ENDOFTEXT|> 1234 3.5 '' 'S  \n\n  end  ",
        f"é🙂 token = \"{'0123456789abcdef' * 2}\" é AKIA{'MADEUP23' * 2} Passwd:'tiny' apikey=abcdef",
        f"{generate_text('long', 60_000)} {passage} {generate_text('long', 300)}",
        "z" * 20_000 + " " + "ab" * 5_000,
    ]
    langs = ["en", "en", "de", None]
    sources = ["web", "web", "web", "books", "é", "Z", "", None]
    docs = [
        Doc(7 * index - 30, text, langs[index % 4], sources[index // 4 % 8])
        for index, text in enumerate(texts)
    ]
    null_id_docs = [
        Doc(None, original),
        Doc(None, generate_text("nameless", 40)),
        Doc(None, None, None, None),
    ]
    id_collision_docs = [
        Doc(docs[3].doc_id, generate_text("second text", 50)),
        Doc(2**62, generate_text("second text", 50)),
    ]
    return [
        *docs,
        *docs[:2],
        docs[85],
        docs[-3],
        *null_id_docs,
        null_id_docs[1],
        *id_collision_docs,
    ]


def make_arrow_table(
    docs: Iterable[Doc], extra_columns: Sequence[str] = ()
) -> pa.Table:
    """Build an Arrow table of the documents, with ``n_chars`` and any extra columns.

    ``n_chars`` is null if the text is null or its length is a multiple of ten.
    """
    rows = [
        {
            **doc._asdict(),
            "n_chars": len(doc.text) if doc.text and len(doc.text) % 10 else None,
        }
        for doc in docs
    ]
    table = pa.Table.from_pylist(rows, DOC_SCHEMA)
    for name in extra_columns:
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    return table


def make_df(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(docs))


def make_docs(texts: Iterable[str | None]) -> list[Doc]:
    return [Doc(doc_id, text) for doc_id, text in enumerate(texts)]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()
