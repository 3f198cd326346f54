import hashlib
import random
import string

import duckdb
from pyspark.sql import functions as F

from txnrisk.llm.exact_copies import (EXACT_COPY_REPORT_SQL, ascii_lower, exact_copies, exact_copy_report,
                                      without_exact_copies)

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected(rows):
    """(id, keep_id, group_size, kept) of every document, by a plain grouping."""
    groups = {}
    for i, text in rows:
        groups.setdefault((text or "").translate(LOWER), []).append(i)
    out = set()
    for ids in groups.values():
        keep = max((i for i in ids if i is not None), default=None)
        out |= {(i, keep, len(ids), i == keep) for i in ids}
    return out


def found(docs, **options):
    rows = exact_copies(docs, **options).collect()
    assert len(rows) == docs.select("doc_id", F.md5(ascii_lower(F.ifnull("text", F.lit(""))))).distinct().count()
    return {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows}


def test_groups_of_odd_documents(odd_documents):
    rows = [tuple(r) for r in odd_documents.select("doc_id", "text").collect()]
    assert found(odd_documents) == expected(rows)


def test_texts_that_share_a_digest_stay_apart(documents):
    # Made up: short texts over few letters, so that copies and digest clashes are common.
    draw = random.Random(3)
    rows = [(i, "".join(draw.choices("aAbBÄä ", k=draw.randint(0, 3)))) for i in range(400)]
    clashing = found(documents(rows), digest=lambda text: F.substring(F.md5(text), 1, 1))
    assert clashing == found(documents(rows)) == expected(rows)


def test_one_text_in_most_rows_and_an_empty_table(documents):
    rows = [(i, "Same" if i % 3 else f"text {i}") for i in range(3_000)]
    assert found(documents(rows).repartition(20)) == expected(rows)
    assert found(documents([])) == set()


def test_kept_rows_have_all_columns(odd_documents):
    kept = without_exact_copies(odd_documents)
    assert kept.columns == odd_documents.columns
    texts = [(r.text or "").translate(LOWER) for r in kept.collect()]
    assert len(texts) == len(set(texts))
    assert set(texts) == {(r.text or "").translate(LOWER) for r in odd_documents.collect()}


def test_report_equals_sql(spark, sf0001):
    tables = duckdb.connect()
    tables.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf0001}/documents.parquet')")
    rows = {tuple(r) for r in exact_copy_report(spark, sf0001).collect()}
    assert rows == set(tables.execute(EXACT_COPY_REPORT_SQL).fetchall())
    doc_id, text = tables.execute("SELECT doc_id, text FROM documents WHERE text <> '' LIMIT 1").fetchall()[0]
    digest = hashlib.sha256(text.translate(LOWER).encode()).hexdigest()
    assert digest in {r[4] for r in rows if r[0] == doc_id}
