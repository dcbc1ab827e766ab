"""Small test corpora and helpers. All text is synthetic."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "one"),
    (9005, "Één wörd 漢字 😀\x00 ▁x\x1c y z"),
    (9005, "Één wörd 漢字 😀\x00 ▁x\x1c y z"),
    (9006, "two texts"),
    (9006, "under one id"),
    (None, "a text without an id"),
    (None, None),
    (-7, "x" * 3000),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


class TextGenerator:
    """Generates synthetic prose from random syllables."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def word(self) -> str:
        if self.random.random() < 0.3:
            return self.random.choice(["the", "of", "and", "a", "to", "in"])
        syllables = "ka lo mi ne su ra ti vo é ñu bre sch ion da pe gu wa ho".split()
        return "".join(self.random.choices(syllables, k=self.random.randint(1, 4)))

    def words(self, count: int) -> str:
        return " ".join(self.word() for _ in range(count))

    def sentence(self) -> str:
        return self.words(self.random.randint(6, 14)).capitalize() + "."

    def prose(self, n_sentences: int) -> str:
        return "".join(
            self.sentence() + self.random.choice("   \n") for _ in range(n_sentences)
        ).strip()

    def edited(self, text: str, n_edits: int) -> str:
        words = text.split(" ")
        for i in self.random.sample(range(len(words)), n_edits):
            words[i] = self.word() + "q"
        return " ".join(words)

    def junk(self, kind: int) -> str:
        """Generate one of five kinds of non-prose text."""
        words = self.words(self.random.randint(60, 200)).split()
        return [
            " ".join(
                word + self.random.choice(["###", "$$$", "***"]) for word in words
            ),
            " ".join(word.upper() + "!!" for word in words),
            " | ".join(words),
            " ".join(word for word in words[:25] for _ in range(6)),
            " ".join(str(self.random.randrange(10**6)) for _ in words),
        ][kind % 5]


def rows_of(df, *columns: str) -> Counter:
    return Counter(tuple(row) for row in df.select(*(columns or df.columns)).collect())


def with_conflicting_columns(df, names: list[str]):
    """Add columns with the given names, plus some likely to cause name collisions or quoting errors in any operator."""
    names = [*names, "_0", "shard", "bucket", "count", "a.b c"]
    return df.selectExpr(*(f"'extra' AS `{name}`" for name in names), "*")


def assert_extra_columns_preserved(df):
    assert rows_of(df, "_0", "shard", "bucket", "count", "`a.b c`").keys() == {
        ("extra",) * 5
    }


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
