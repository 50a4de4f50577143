"""Generate small versions of the standard tables with many edge cases.

All data is synthetic, including the malformed lines. The small vocabulary of short words makes exact ties common.
"""

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import instant

ASCII_WORDS = ["x", "X", "y", "z", '"q"', "a\\b", "%20", "\x01", "0"]
# These two characters sort in opposite orders by UTF-8 bytes and by UTF-16 code units.
SORT_ORDER_EDGE_CASES = ["\N{GRINNING FACE}", "\N{HALFWIDTH WHITE CIRCLE}"]
WORDS = [
    *ASCII_WORDS,
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "no\N{NO-BREAK SPACE}break",
    "词",
    *SORT_ORDER_EDGE_CASES,
]
SEPARATORS = [" ", " ", "  ", "\t", "\n", "\r\n", "\r", "\x0b", "\f"]
FOLDER_LABELS = ["a", "A", "a b", "c++", "007", "词", "a\x01"]
LABELS = [*FOLDER_LABELS, *SORT_ORDER_EDGE_CASES, 'it\'s "\\"', "tab\tbed", ""]
COUNTS = [
    "1",
    "2",
    "3",
    "007",
    "5000000000",
    "0",
    "-1",
    "+1",
    " 1",
    "1.0",
    "many",
    "",
    "1" * 19,
    "١",
]
SCORES = [
    "-1.5",
    "-2",
    " -3.25E1 ",
    "+.5",
    "1.",
    "NaN",
    "-Infinity",
    "nan",
    "1f",
    "",
    "-4\tmore",
]

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_COLUMN_TYPES = {
    "content": pa.binary(),
    "deleted": pa.bool_(),
    **dict.fromkeys(["doc_id", "change_id", "review_id", "byte_offset"], pa.int64()),
    **dict.fromkeys(
        ["written_at", "received_at", "changed_at", "reviewed_at"], _TIMESTAMP_TYPE
    ),
}


def write_table(path: Path, columns: str, rows: list[tuple]) -> None:
    """Write rows to a Parquet file, deriving the schema from the space-separated column names."""
    schema = pa.schema(
        {name: _COLUMN_TYPES.get(name, pa.string()) for name in columns.split()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


class _RandomDataGenerator(random.Random):
    """Generates random values and rows for each table."""

    def text(self, separators: list[str] = SEPARATORS) -> str:
        words = self.choices(
            self.sample(WORDS, self.choice([1, 2, 5, 9])),
            k=self.choice([0, 1, 1, 2, 3, 5, 12, 40]),
        )
        body = "".join(word + self.choice(separators) for word in words)
        return self.choice(["", "", self.choice(separators)]) + self.choice(
            [body, body[:-1]]
        )

    def line(self) -> str:
        return self.text([" ", "  ", "\t", "\x0b"])

    def maybe(self, *values: object) -> object:
        return None if self.random() < 0.1 else self.choice(values)

    def fields(self, *choices: list[str]) -> str:
        """Return a tab-separated line with one random value per field, occasionally truncated."""
        line = "\t".join(map(self.choice, choices))
        return line[: self.randrange(len(line) + 1)] if self.random() < 0.1 else line

    def january(self) -> datetime.datetime:
        offset = datetime.timedelta(
            hours=12 * self.randrange(8), microseconds=self.choice([-1, 0, 0])
        )
        return instant("2025-01-01") + offset

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        """Return the rows in random order with duplicates added, heavily skewed towards the first row."""
        rows = (
            rows + self.choices(rows, k=len(rows) // 4) + [rows[0]] * (len(rows) // 2)
        )
        return self.sample(rows, len(rows))

    def files(self) -> list[tuple]:
        roots = ["train", "train", "test", "training"]
        subdirs = ["", "", "old/", "_tmp/", "a/"]
        names = ["1", "2", "my doc", "3%+", ".swap", "_log"]
        files = {
            "loose": "x",
            "train/loose": "x\ny",
            "train/mute/1": "\n \n",
            "test/stranger/1": "new\n",
        }
        for _ in range(150):
            path = f"{self.choice(roots)}/{self.choice(subdirs)}{self.choice(FOLDER_LABELS)}/{self.choice(names)}"
            files[path] = self.choice(["", "", "\N{BYTE ORDER MARK}"]) + self.text(
                ["\n"] * 6 + SEPARATORS
            )
        return [(path, text.encode()) for path, text in files.items()]

    def shipped_lines(self) -> list[tuple]:
        lines = [
            (self.choice(["t/a/1", "t/b/1", "a/2", "loose"]), offset, self.line())
            for offset in range(30)
        ]
        return self.with_copies([*lines, ("t/blank", 0, "")])

    def doc_count_lines(self) -> list[tuple]:
        lines = [
            self.fields([*FOLDER_LABELS, ""], COUNTS[:4] + COUNTS) for _ in range(30)
        ]
        return [("part-0", line) for line in [*lines, "mute\t4", "a\t1\t1"]]

    def term_count_lines(self) -> list[tuple]:
        terms = [*WORDS, " x", "y ", "x y", "x\ty", "", " "]
        lines = [
            self.fields([*FOLDER_LABELS, ""], terms, COUNTS[:4] * 4 + COUNTS)
            for _ in range(120)
        ]
        return [
            (self.choice(["part-0", "part-1"]), line)
            for line in [*lines, "orphan\tx\t1", "a\t3"]
        ]

    def prepared_lines(self) -> list[tuple]:
        lines = [
            self.fields([*FOLDER_LABELS, ""], ["1", "2 2", ""], [self.line()])
            for _ in range(50)
        ]
        return self.with_copies([("part-0", line) for line in lines])

    def prediction_lines(self) -> list[tuple]:
        doc_names = [f"d{i}" for i in range(12)]
        lines = [
            self.fields(list("abc"), doc_names, list("aabz"), SCORES).removesuffix("\t")
            for _ in range(120)
        ]
        rows = [(self.choice(["r", "R", "a/b=%+"]), "part-0", line) for line in lines]
        return [*self.with_copies(rows), ("broken", "part-0", "a\t\tb")]

    def document(self, doc_id: int, labels: list[str]) -> tuple:
        times = [
            "1969-12-31T23:59:59",
            "2024-01-31T23:59:59.999999",
            "2024-02-01",
            "2024-05-05",
            "2024-12-31T23:00",
        ]
        written_at = self.maybe(*map(instant, times))
        return (
            doc_id,
            self.maybe(*labels),
            self.maybe(self.text()),
            self.maybe("s", "all"),
            written_at,
        )

    def change(self, change_id: int) -> tuple:
        label = self.maybe(*LABELS, "late")
        text = self.maybe(self.text())
        return (
            change_id,
            self.randrange(50, 80),
            self.random() < 0.3,
            label,
            text,
            self.january(),
        )

    def arrival(self, doc_id: int) -> tuple:
        return (
            doc_id,
            self.maybe(self.text(), self.text() + " new"),
            self.maybe(self.january()),
            self.january(),
        )

    def review(self, review_id: int) -> tuple:
        return (
            review_id,
            self.randrange(15, 45),
            self.maybe(*LABELS, "stranger", "mute"),
            self.january(),
        )


def generate_edge_case_tables(seed: int) -> dict[str, tuple[str, list[tuple]]]:
    """Return a mapping from table name to its column names and generated rows."""
    generator = _RandomDataGenerator(seed)
    doc_columns = "doc_id label text source written_at"
    train = [generator.document(doc_id, LABELS) for doc_id in range(-30, 60)]
    train += [(70, "mute", " ", None, None), (71, "single", "only", None, None)]
    test = [
        generator.document(doc_id, [*LABELS, "stranger", "mute"])
        for doc_id in range(-10, 50)
    ]
    changes = generator.with_copies(
        [generator.change(change_id) for change_id in range(60)]
    )
    incoming_docs = generator.with_copies(
        [generator.arrival(doc_id) for doc_id in range(40)]
    )
    reviews = generator.with_copies(
        [generator.review(review_id) for review_id in range(60)]
    )
    return {
        "corpus_files": ("path content", generator.files()),
        "shipped_lines": ("path byte_offset line", generator.shipped_lines()),
        "doc_count_lines": ("file_name line", generator.doc_count_lines()),
        "term_count_lines": ("file_name line", generator.term_count_lines()),
        "prepared_lines": ("file_name line", generator.prepared_lines()),
        "prediction_lines": ("run_name file_name line", generator.prediction_lines()),
        "train_docs": (doc_columns, train),
        "test_docs": (doc_columns, [*test, (99, "a", "x new " * 600, None, None)]),
        "documents": ("doc_id lang text", [row[:3] for row in train]),
        "train_changes": ("change_id doc_id deleted label text changed_at", changes),
        "incoming_docs": ("doc_id text written_at received_at", incoming_docs),
        "label_reviews": ("review_id doc_id label reviewed_at", reviews),
    }


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    """Write all tables to ``output_dir`` as Parquet files and return its path."""
    for name, (columns, rows) in generate_edge_case_tables(seed).items():
        write_table(output_dir / f"{name}.parquet", columns, rows)
    return str(output_dir)
