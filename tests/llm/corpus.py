"""Small test corpora and the reference word tokenizer used to compute expected results."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from plumbledger.operators.frames import summary_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "ÉCOLE École école\u00a0no\u3000break \x00 nul \x1c\x85 end",
    "👩‍👩‍👧 漢字 かな 한글 e\u0301 İ ΣΑΣ. 𝔘𝔫𝔦",
    "12345 !!! ---",
]


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def generate_text(seed, num_words, vocab_size=2000):
    """Generate synthetic text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def make_documents_df(spark, texts, partitions=3):
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    return summary_table(spark, rows, DOCUMENT_SCHEMA).repartition(partitions)


def read_table_rows(source_dir, table_name="documents"):
    return pq.read_table(f"{source_dir}/{table_name}.parquet").to_pylist()


def index_by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def to_arrow_strings(texts):
    return pa.array([text or "" for text in texts], pa.string())
