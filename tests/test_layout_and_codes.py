"""Table layout keeps every row; the code classifier beats guessing the commonest code on held-out rows."""

import glob

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerline import tables as tb
from ledgerline.operators import expense_codes as E
from ledgerline.plans import layout


def test_cluster_by_keys_keeps_the_multiset(spark, odd, scratch):
    for name in ("rcpt", "filer_filings", "filername"):
        df = tb.read_table(spark, odd, name)
        out = layout.cluster_by_keys(df, f"{scratch}/layout/{name}", partitions=6)
        assert out.exceptAll(df).count() == 0
        assert df.exceptAll(out).count() == 0


def _share_read(path, column, values):
    """Mean share of a table's files whose smallest and largest value leave room for a value."""
    spans = []
    for name in glob.glob(f"{path}/*.parquet"):
        file = pq.ParquetFile(name)
        place = file.schema_arrow.names.index(column)
        parts = [file.metadata.row_group(g).column(place).statistics for g in range(file.metadata.num_row_groups)]
        parts = [p for p in parts if p is not None and p.has_min_max]
        spans.append((min(p.min for p in parts), max(p.max for p in parts)) if parts else None)
    return sum(sum(s is not None and s[0] <= v <= s[1] for s in spans) for v in values) / len(values) / len(spans)


def test_every_lookup_column_skips_most_files(spark, data_root, scratch):
    df = tb.read_table(spark, f"{data_root}/sf0.1", "filer_filings")
    layout.cluster_by_keys(df, f"{scratch}/layout/skipping", partitions=256)
    for column in ("filing_id", "filer_id", "form_id", "filing_date"):
        values = [r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(F.rand(3)).limit(50)
                  .collect()]
        share = _share_read(f"{scratch}/layout/skipping", column, values)
        assert share < 0.4, (column, share)


def test_neighbours_on_the_curve_are_neighbours_in_space():
    points = np.array(np.meshgrid(*[range(8)] * 3)).reshape(3, -1)
    places = layout.hilbert_positions(points, bits=3)
    assert sorted(places) == list(range(512))
    steps = np.abs(np.diff(points[:, np.argsort(places)], axis=1)).sum(axis=0)
    assert (steps == 1).all()


def test_files_follow_the_size_of_the_table():
    assert [layout.file_count(n, 200.0) for n in (0, 1_000, 10**7, 10**12)] == [1, 1, 4, 372_530]


def test_layouts_replace_tables_together(spark, scratch):
    rows = spark.createDataFrame([(1, None), (1, None), (2, "A")], "filing_id long, form_id string")
    folder = f"{scratch}/layout/together"
    assert [tuple(r) for r in layout.cluster_tables({"own": rows, "none": rows.limit(0)}, folder).orderBy("table_name").collect()] \
        == [("none", 0, 0), ("own", 3, 3)]
    assert sorted(tb.read_table(spark, folder, "own").collect()) == sorted(rows.collect())
    assert tb.table_names(spark, folder) == ["none", "own"]


def test_classifier_held_out_accuracy(spark, sf001):
    prepared = E.with_code_text(tb.read_table(spark, sf001, "expn")).where(F.col("code").isNotNull())
    train, test = prepared.randomSplit([0.8, 0.2], seed=11)
    model = E.train(train)
    scored = E.propose(model, test)
    accuracy = scored.select(F.avg((F.col("proposed_code") == F.col("code")).cast("double"))).first()[0]
    commonest = train.groupBy("code").count().orderBy(F.desc("count")).first()["code"]
    baseline = test.select(F.avg((F.col("code") == commonest).cast("double"))).first()[0]
    assert accuracy > baseline


def test_classifier_scores_only_uncoded_rows(spark, odd):
    expn = tb.read_table(spark, odd, "expn")
    out = E.expense_code_classifier(expn)
    uncoded = E.with_code_text(expn).where(F.col("code").isNull()).count()
    assert out.count() == uncoded
    assert out.where((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0


def test_files_of_many_short_columns_fit_in_memory(spark, scratch, monkeypatch):
    monkeypatch.setattr(layout, "FILE_BYTES", 64 << 10)
    df = spark.range(2_000).select(F.col("id").alias("filing_id"), *[F.lit(1).alias(f"c{i}") for i in range(19)])
    assert layout.cluster_by_keys(df, f"{scratch}/layout/short").count() == 2_000
    assert len(glob.glob(f"{scratch}/layout/short/*.parquet")) >= 8
