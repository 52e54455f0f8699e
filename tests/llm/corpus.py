"""Small synthetic corpora for tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})

# Names that the operators use for their output and intermediate columns.
CLASHING_NAMES = """
    fingerprint component_id kept keep_id group_size text_hash row record leader content bucket salt
    count score predicted label spans matches kind start end piece length ids sequence_id offset
    rank payload result parts found word sketch lang_pred one_stays
""".split()

_SYLLABLES = {
    "aa": "ka lo mi ne su ta ri vo pe du".split(),
    "bb": "sch ung ber ach pf ie tz ö ü keit".split(),
    "cc": "да ни ко ры сь жу ле по ть вы".split(),
}


def generate_text(seed, words=120, lang="aa"):
    """Generate sentences of synthetic words from a random seed."""
    rng = random.Random(seed)
    syllables = _SYLLABLES[lang]
    random_words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    ]
    sentences = (
        " ".join(random_words[start : start + 9]).capitalize() + "."
        for start in range(0, words, 9)
    )
    return " ".join(sentences)


def edge_case_rows():
    """Return rows with nulls, empty, blank and very long texts, unusual characters, ties and duplicates."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "One"),
        (5, "one  TWO"),
        (6, "  Ünï cödé İ ẞ 🙂 é ́x 中文 \x00\x1c\x85 ▁a ▁ <s> <|endoftext|> it's "),
        (7, generate_text(7)),
        (7, generate_text(7)),
        (8, generate_text(7)),
        (9, generate_text(9)),
        (9, generate_text(10)),
        (None, generate_text(11)),
        (None, generate_text(11)),
        (None, generate_text(9)),
        (None, None),
        (-(2**63), generate_text(12)),
        (2**63 - 1, generate_text(13, words=30_000)),
        (14, "x" * 20_000),
    ]


def documents(spark, rows, partitions=3):
    """Create a DataFrame of ``(doc_id, text)`` pairs, with extra columns to test name collisions."""
    schema = pa.schema([DOCUMENTS.field("doc_id"), DOCUMENTS.field("text")])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for name in CLASHING_NAMES:
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(partitions)


def write_corpus(data_dir, rows, labels=()):
    """Write ``(doc_id, text[, lang])`` rows and labels as Parquet and return the directory path."""
    document_records = [
        dict(zip(DOCUMENTS.names, row), n_chars=len(row[1] or "")) for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(document_records, DOCUMENTS),
        data_dir / "documents.parquet",
    )
    label_records = [dict(zip(LABELS.names, label)) for label in labels]
    pq.write_table(
        pa.Table.from_pylist(label_records, LABELS), data_dir / "labels.parquet"
    )
    return str(data_dir)


def read_corpus_rows(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def nulls_last_key(doc_id):
    return doc_id is None, doc_id
