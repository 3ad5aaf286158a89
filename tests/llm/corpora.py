"""Helpers for building small test corpora. All generated text, noise and corruption is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = {
    "aa": "ka lo mi nu ta re po si va ju".split(),
    "bb": "sch ung ber tz ich ö ein keit pf ä".split(),
    "cc": "ción ez ll ñ ado que os ga rr í".split(),
    "dd": "東 京 の は を 語 で す 本 人".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 !?",
    "Tab\tand\nline  ends     ",
    "É é İ ß 😀 👩‍👩‍👧 ▁ � \x00",
    "<|endoftext|> <s> </s> <0x41>",
    "ab" * 400,
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "data value name position offset start range key home score kept count row others spans "
    "component slice _salt _data odd.name"
).split()


def generate_text(seed, num_words, language="aa"):
    """Generate text with a long-tailed word frequency distribution."""
    rng = random.Random(str(seed))
    syllables = SYLLABLES[language]
    word_ids = (int(10 ** (4 * rng.random())) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def replace_random_words(text, seed, num_replacements):
    """Replace ``num_replacements`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def generate_low_quality_text(seed):
    words = generate_text(seed, 60).split()
    if seed % 2:
        return " ".join(f"{word.upper()}!!" for word in words)
    return " ".join(word + "$#%"[len(word) % 3] * 3 for word in words)


def table(texts, ids=None, **columns):
    ids = range(len(texts)) if ids is None else ids
    return pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            **columns,
        }
    )


def make_documents_df(spark, texts, ids=None, **columns):
    """Build a multi-partition documents DataFrame with extra columns to expose name collisions."""
    extra_columns = dict.fromkeys(
        CONFLICTING_COLUMNS, pa.array(["extra"] * len(texts), pa.string())
    )
    return spark.createDataFrame(
        table(texts, ids, **extra_columns, **columns)
    ).repartition(3)


def write_corpus(data_dir, texts, ids=None, languages=None, quality=None):
    """Write documents and labels to ``data_dir`` as Parquet and return its path."""
    num_docs = len(texts)
    documents = table(
        texts,
        ids,
        lang=pa.array(languages or [None] * num_docs, pa.string()),
        source=pa.array([None] * num_docs, pa.string()),
        n_chars=pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    )
    label_values = pa.array(quality or [None] * num_docs, pa.int32())
    pq.write_table(documents, data_dir / "documents.parquet")
    labels = pa.table(
        {"doc_id": documents["doc_id"], "quality": label_values, "toxic": label_values}
    )
    pq.write_table(labels, data_dir / "labels.parquet")
    return str(data_dir)


def read_texts(data_dir):
    columns = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text"]
    ).to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))


def collect_by_id(df):
    """Collect rows into a dict keyed by ``doc_id``, asserting that IDs are unique."""
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
