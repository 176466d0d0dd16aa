"""Small test corpora. All texts, including the malformed ones, are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

# Column names the operators use internally, for testing name collisions.
COLLIDING_COLUMN_NAMES = (
    "anchor before bytes count digest doc family ids kept key label length n_shingles offset "
    "origin piece pool quality row score size spans start taken weight words _cell _range"
).split()

_SYLLABLES = "an ble ci dor é fu ga hin ß ko lu mé ño or pa qui ra sto tu ve".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate seeded random text in which a word 5-gram is very unlikely to repeat."""
    rng = random.Random(seed)
    suffixes = [*[""] * 9, ","]
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) + rng.choice(suffixes)
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


EDGE_CASE_TEXTS = {
    -(2**62): generate_text(1, 60),
    -3: None,
    0: "",
    1: " \t\n\x0b\x0c\r ",
    2: "one",
    3: "ONE",
    4: "Écu\xa0ÉCU 𝒜 漢字 \x00 x\x1f y",
    5: generate_text(1, 60),
    6: "ab " * 400,
    7: "a" * 700,
    8: generate_text(2, 30_000),
    9: "It's  here,\n\n <|endoftext|>. \xa0 Twice.  ",
    2**62: generate_text(3, 40) + "\n" + generate_text(1, 60),
}


def make_documents_df(spark: SparkSession, texts: dict | list[tuple]) -> DataFrame:
    """Build a DataFrame of up to three partitions from (doc_id, text[, source]) entries."""
    entries = texts.items() if isinstance(texts, dict) else texts
    rows = [
        dict(zip(("doc_id", "text", "source"), entry))
        | {"n_chars": len(entry[1] or "")}
        for entry in entries
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA)).coalesce(
        3
    )


def add_colliding_columns(docs: DataFrame) -> DataFrame:
    """Add a placeholder column to `docs` for every name in `COLLIDING_COLUMN_NAMES`."""
    return docs.withColumns({name: lit("clash") for name in COLLIDING_COLUMN_NAMES})


def make_dirty_documents_df(spark: SparkSession, texts: dict) -> DataFrame:
    """Build a documents DataFrame with duplicate ids, null ids and colliding columns added.

    An operator keyed on doc_id should treat it the same as the clean corpus.
    """
    doc_id = next(doc_id for doc_id, text in texts.items() if text)
    dirty_rows = [
        (doc_id, texts[doc_id]),
        (doc_id, None),
        (None, "no name"),
        (None, None),
    ]
    return add_colliding_columns(
        make_documents_df(spark, [*texts.items(), *dirty_rows])
    )


def load_sample_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def write_data_dir(folder, docs: DataFrame) -> str:
    docs.write.parquet(f"{folder}/documents.parquet")
    return str(folder)
