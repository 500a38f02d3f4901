"""Helpers for building small test corpora. All text, including malformed text, is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tillbook.sources.inputs import input_path

SYLLABLES = {
    "north": "ka ko ki tu ta nen lla ssa mi va jo ri hä yö".split(),
    "south": "bra do ce lio que mos pa ge ñu fe zza dra gli bo".split(),
    "east": "ба во гу да же зи ко лю мы ня ро сту".split(),
}

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
_TABLE_SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}


def prose(seed, n_words=80, lang="north"):
    """Generate sentences of synthetic words, with almost no phrase overlap between seeds."""
    rng = random.Random(f"{lang} {seed}")
    syllable_counts = (rng.randint(1, 4) for _ in range(n_words))
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=count)) for count in syllable_counts
    )
    return "".join(
        word + rng.choice([" "] * 9 + [". ", ".\n"]) for word in words
    ).rstrip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "1234 !!! #$",
    "x",
    "Two words",
    "ÉCOLE École\u00a0straße İstanbul \U0001f3ec\u2003\x00\x1c\x85 e\u0301 漢字",
    "a a a a a",
    "same line\nsame line\r\nsame line\n \n \n",
    "y" * 5_000,
]


def make_document(doc_id, text, **overrides):
    n_chars = None if text is None else len(text)
    defaults = {"lang": "north", "source": f"source {doc_id}", "n_chars": n_chars}
    return {"doc_id": doc_id, "text": text} | defaults | overrides


def make_documents_df(spark, rows):
    """Create a DataFrame from document dicts or raw texts, using a text's index as its doc_id."""
    rows = [
        row if isinstance(row, dict) else make_document(i, row)
        for i, row in enumerate(rows)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)).coalesce(
        2
    )


def labels(spark, pairs):
    columns = [pa.array([pair[i] for pair in pairs], pa.int64()) for i in (0, 1)]
    return spark.createDataFrame(pa.table(columns, names=["doc_id", "label"]))


def write_data_dir(data_dir, **tables):
    """Write the input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in _TABLE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            input_path(data_dir, name),
        )
    return str(data_dir)


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def check_operator_contract(spark, operator):
    """Assert the contract for column-adding operators and return output rows keyed by text."""
    rows = [
        make_document(i, text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, prose("long", 120_000)])
    ]
    rows += [make_document(99, prose(99))] * 2 + [
        make_document(None, prose(99), lang=None, source=None)
    ]
    docs_df = make_documents_df(spark, rows)
    added_cols = [
        name for name in operator(docs_df).columns if name not in docs_df.columns
    ]
    passthrough_cols = ["fields", "marks", "lower_text", "row", "a.b"]
    conflicting_df = docs_df.withColumns(
        dict.fromkeys([*added_cols, *passthrough_cols], lit("mine"))
    )

    result_df = operator(conflicting_df)
    assert sorted(result_df.columns) == sorted(conflicting_df.columns)
    assert operator(make_documents_df(spark, [])).collect() == []
    actual = result_df.collect()
    assert len(actual) == len(rows) and all(
        row[name] == "mine" for row in actual for name in passthrough_cols
    )
    assert not any(row[name] == "mine" for row in actual for name in added_cols)
    duplicate_outputs = [
        [row[name] for name in added_cols] for row in actual if row.text == prose(99)
    ]
    assert duplicate_outputs == duplicate_outputs[:1] * 3
    by_text = {row.text: row for row in actual}
    assert [by_text[None][name] for name in added_cols] == [
        by_text[""][name] for name in added_cols
    ]
    return by_text
