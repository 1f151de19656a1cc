"""Small test corpora. All texts, pages and URLs are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import settings
from hypothesis import strategies as st

from matinee.sources.tables import table_path

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}

# Extra columns added to every table, named to collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = [
    "id",
    "row",
    "size",
    "score",
    "digest",
    "label",
    "start",
    "ids",
    "vector",
    "a.b c",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "word",
    "  two  words \n",
    "<|endoftext|> and </s> <unk> <0x41>",
    "nul\x00byte, no-break space,　wide and ▁marks▁",
    "it's 12.5%,  they'll say.\r\n\r\n  ﬁne ①",
    "漢字とかな 😀🫠 \U000e0041 é straße Привет.",
    "x" * 5000,
]

_TEXT_FRAGMENTS = [
    *"ab eth.,'s\n\r\t▁éß\0 　 \x1c\x85😀🫠中1ﬁÅ¨",
    "é",
    "the",
    "ing",
    "  ",
]
edge_case_text_strategy = st.lists(
    st.lists(
        st.sampled_from([*_TEXT_FRAGMENTS, "<|endoftext|>", "<s>"]), max_size=30
    ).map("".join)
    | st.text(max_size=30),
    min_size=1,
    max_size=8,
)
property_test_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


def generate_text(seed, num_words):
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def mutate_text(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def make_edge_case_documents():
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 200_000),
        *[generate_text(n, 20 + 9 * n) for n in range(1, 25)],
    ]
    texts += [texts[-1], mutate_text(texts[-1], 1, 2), mutate_text(texts[-2], 2, 60)]
    sources = ["b", None, "", "B", "é", "￿", "😀"]
    rows = [
        (
            (n - 5) * 2**33 + n,
            text,
            sources[n % 7],
            len(text) if text and n % 9 else None,
        )
        for n, text in enumerate(texts)
    ]
    duplicate_id_row = (rows[21][0], generate_text(97, 40), "b", 1)
    rows += [rows[20], rows[20], rows[0], duplicate_id_row]
    rows += [
        (None, generate_text(98, 30), "b", 5),
        (None, rows[22][1], None, -1),
        (7, "", "blank", 0),
    ]
    return random.Random(0).sample(rows, len(rows))


def make_edge_case_labels():
    ids = sorted({row[0] for row in make_edge_case_documents()} - {None})
    rows = [(doc_id, int(n % 8 > 0), int(n % 8 == 1)) for n, doc_id in enumerate(ids)]
    return [
        *rows,
        rows[3],
        (ids[4], 0, 1),
        (ids[5], None, None),
        (None, 1, 1),
        (-1, 7, 7),
    ]


def make_edge_case_embeddings():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(6, 8))
    vectors = (
        centroids[np.arange(90) % 6] + 0.3 * rng.normal(size=(90, 8))
    ) * rng.random((90, 1))
    vectors = [*vectors.tolist(), *[[1.0] * 8] * 40, [1e30] * 8, [-0.0, *[1e-30] * 7]]
    invalid_vectors = [
        None,
        [],
        [0.0] * 8,
        *[[value, *[1.0] * 7] for value in (None, np.nan, np.inf)],
        [1.0],
    ]
    rows = [
        (10 * (n - 5), vector)
        for n, vector in enumerate([*vectors, *invalid_vectors, *invalid_vectors])
    ]
    return [*rows, rows[3], rows[3], (None, rows[8][1]), (None, None)]


def make_edge_case_pages():
    bodies = [
        None,
        "",
        "é" * 500,
        "é" * 499 + "e",
        "\r\n\r\nWARC/1.1\r\n" * 90,
        generate_text(1, 300_000),
    ]
    urls = [
        None,
        "",
        "https://example.org/a b\r\nWARC-Type: revisit",
        "https://example.org/é",
    ]
    rows = [(7 - n, urls[n % 4], bodies[n % 6]) for n in range(18)]
    return [
        *rows,
        rows[2],
        rows[8],
        (None, None, bodies[2]),
        *[(None, None, "y" * 2000)] * 2,
    ]


def table(name, rows):
    columns = list(zip(*rows)) or [[]] * len(SCHEMAS[name])
    schema_columns = dict(
        zip(SCHEMAS[name], map(pa.array, columns, SCHEMAS[name].values()))
    )
    return pa.table(
        schema_columns
        | {
            key: pa.array(["clash"] * len(rows), pa.string())
            for key in CONFLICTING_COLUMN_NAMES
        }
    )


def write_corpus(corpus_dir, **tables):
    """Write each table as three Parquet files; tables that are not provided are written empty."""
    for name in SCHEMAS:
        path = corpus_dir / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        for part in range(3):
            pq.write_table(
                table(name, tables.get(name, [])[part::3]), path / f"{part}.parquet"
            )
    return str(corpus_dir)


def read_rows(corpus_dir, name, *columns):
    rows = pq.read_table(
        table_path(corpus_dir, name), columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def brute_force_components(ids, adjacency):
    """Return each node's degree and its component's minimum id, given an adjacency matrix."""
    adjacency = np.array(adjacency, bool).reshape(len(ids), len(ids)) & ~np.eye(
        len(ids), dtype=bool
    )
    reachability = (adjacency | np.eye(len(ids), dtype=bool)).astype(np.float32)
    for _ in range(len(ids).bit_length()):
        reachability = (reachability @ reachability > 0).astype(np.float32)
    components = [
        [ids[n] for n in np.flatnonzero(row) if ids[n] is not None]
        for row in reachability
    ]
    return [
        (int(row.sum()), min(component, default=None))
        for row, component in zip(adjacency, components)
    ]
