"""Helpers for building small test corpora. All words, pages and credentials in these tests are synthetic."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    },
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}

# Added to every table to catch name collisions with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "n_tokens size key start end score rejected held_out lang_pred shard turn row ids count kind label words number"
    " target taken n_shingles component_id n_words n_chars spans sketch"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "a",
    "12 34",
    "\0",
    "İΣ ΟΔΟΣ ﬁ ſ é ́x",
    "no break here\x85\x1c",
    "😀 世界 它's I'LL",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>",
    "aaaaaaa " + "ab" * 300 + " " + "!" * 99,
]


def words(
    seed: int,
    n_words: int,
    syllables: str = "ba be bi ko ku la li mo mu na ne ra ri sa so ta ti vu",
) -> list[str]:
    """Generate random words of two to four syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def random_text(seed: int, n_words: int) -> str:
    return " ".join(words(seed, n_words))


def texts_as_rows(texts: list[str | None], column: str = "text") -> list[dict]:
    return [{column: text} for text in texts]


def write_corpus(output_dir: Path, **tables: list[dict]) -> str:
    """Write each table as Parquet, leaving unspecified tables empty. Ids default to the zero-based row index."""
    output_dir.mkdir(parents=True)
    for name, columns in SCHEMAS.items():
        extra_columns, id_column = dict.fromkeys(CONFLICTING_COLUMNS, "extra"), next(
            iter(columns)
        )
        rows = [
            {id_column: index} | extra_columns | row
            for index, row in enumerate(tables.get(name, []))
        ]
        schema = pa.schema(columns | dict.fromkeys(CONFLICTING_COLUMNS, pa.string()))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))
